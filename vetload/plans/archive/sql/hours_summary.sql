WITH fact AS (SELECT *, centro IS NULL OR data_criacao IS NULL AS fora FROM ({{dated_archive}}))
SELECT arquivo, count(*) AS linhas, count(DISTINCT hora) AS valores_distintos,
       avg(hora)::DOUBLE AS media_horas, sum(hora)::DOUBLE AS total_horas,
       count(*) FILTER (fora) AS linhas_fora, coalesce(sum(hora) FILTER (fora), 0)::DOUBLE AS horas_fora
FROM ({{classified_fact}})
GROUP BY arquivo
