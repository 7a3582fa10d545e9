-- The workload report of the rows of "fact", with exact hours.
SELECT classificacao, centro, year(entrada)::INT AS ano, month(entrada)::INT AS mes,
       strftime(entrada, '%Y-%m') AS periodo, count(*) AS contagem, sum(hora) AS total_horas
FROM (SELECT classificacao, centro, hora, data_criacao::TIMESTAMP AS entrada FROM ({{classified_fact}}))
WHERE centro IS NOT NULL AND entrada IS NOT NULL
GROUP BY ALL
