WITH fact AS (SELECT * FROM ({{dated_archive}}) WHERE arquivo = ({{newest_snapshot_name}}))
SELECT * REPLACE (total_horas::DOUBLE AS total_horas) FROM ({{monthly_fact}})
