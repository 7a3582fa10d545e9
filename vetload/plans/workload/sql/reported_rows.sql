SELECT *, strftime(data_criacao, '%Y-%m') AS periodo
FROM ({{prepare_sales}})
WHERE centro IS NOT NULL AND data_criacao IS NOT NULL
