SELECT ano, mes, strftime(data_criacao, '%Y-%m') AS periodo, count(*) AS faturas
FROM ({{entry_months}})
WHERE data_criacao IS NOT NULL
GROUP BY ALL
