SELECT numero_produto, id_centro, cod_produto, count(*) AS linhas, count(DISTINCT id) AS faturas,
       coalesce(sum(valor_venda), 0) AS valor_venda, max(data_documento) AS ultima
FROM ({{invoiced_lines}})
JOIN ({{catalogue}}) USING (numero_produto)
ANTI JOIN centre_prices USING (numero_produto, id_centro)
WHERE servico AND data_documento BETWEEN '2023-01-01' AND '2025-06-16 12:00:00'
GROUP BY ALL
