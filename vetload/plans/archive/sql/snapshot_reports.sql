WITH fact AS ({{dated_archive}})
SELECT arquivo, classificacao, centro, strftime(data_criacao, '%Y-%m') AS periodo, count(*) AS contagem,
       sum(hora) AS horas
FROM ({{classified_fact}})
WHERE centro IS NOT NULL AND data_criacao IS NOT NULL
GROUP BY ALL
