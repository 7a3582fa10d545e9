SELECT l.id AS id_cabecalho, c.sigla AS centro, l.data_criacao, p.cod_produto, l.quantidade, l.valor_venda
FROM ({{invoiced_lines}}) l
JOIN ({{catalogue}}) p USING (numero_produto)
LEFT JOIN companies c ON c.id = l.id_empresa
WHERE contains(lower(p.secao), 'laboratório')
  AND l.data_documento BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-06-16 12:00:00'
