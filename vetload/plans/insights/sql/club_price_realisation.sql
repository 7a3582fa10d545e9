SELECT centro, ano, coalesce(produto ILIKE '%clube%', false) AS clube, count(*) AS linhas,
       count(*) FILTER (valor_total > 0) AS comparaveis,
       coalesce(sum(valor_total) FILTER (valor_total > 0), 0) AS valor_tabela,
       coalesce(sum(valor_venda) FILTER (valor_total > 0), 0) AS receita,
       count(*) FILTER (valor_total > 0 AND valor_venda < valor_total) AS abaixo,
       receita::DOUBLE / nullif(valor_tabela, 0)::DOUBLE AS realizacao
FROM ({{reported_rows}})
GROUP BY 1, 2, 3
