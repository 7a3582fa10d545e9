WITH services AS ({{reported_rows}})
SELECT classificacao, centro, ano, count(*) AS contagem, sum(hora)::DOUBLE AS total_horas,
       count(DISTINCT id_animal) AS animais,
       sum(hora)::DOUBLE / (SELECT nullif(sum(hora), 0)::DOUBLE FROM services) AS quota
FROM services
GROUP BY CUBE (classificacao, centro, ano)
HAVING count(*) > 0
