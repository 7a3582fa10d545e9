WITH fact AS ({{sales_extract}})
SELECT * REPLACE (total_horas::DOUBLE AS total_horas) FROM ({{monthly_fact}})
