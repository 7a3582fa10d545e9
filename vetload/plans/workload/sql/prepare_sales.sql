WITH fact AS ({{sales_extract}})
SELECT * EXCLUDE (s, f, c, hora) REPLACE (data_criacao::TIMESTAMP AS data_criacao,
       coalesce(valor_venda, 0) AS valor_venda),
       year(data_criacao::TIMESTAMP)::INT AS ano, month(data_criacao::TIMESTAMP)::INT AS mes, hora
FROM ({{classified_fact}})
