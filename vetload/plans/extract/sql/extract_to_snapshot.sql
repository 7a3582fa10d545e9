SELECT centro, count(*) AS linhas, count(DISTINCT documento) AS documentos,
       coalesce(sum(valor_venda), 0) AS valor_venda, coalesce(sum(valor_total), 0) AS valor_total,
       min(data_criacao) AS primeira, max(data_criacao) AS ultima
FROM ({{sales_extract}})
GROUP BY centro
