WITH fact AS (SELECT * FROM ({{prepare_sales}}) WHERE id_animal IS NOT NULL AND data_criacao IS NOT NULL),
visits AS (SELECT id_animal, centro, data_criacao::DATE AS dia, f FROM ({{trimmed_labels}})),
waits AS (
    SELECT *, (SELECT min(r.dia - c.dia) FROM visits r
               WHERE r.f = 'Retorno' AND r.id_animal = c.id_animal AND r.dia - c.dia BETWEEN 1 AND 30) AS wait
    FROM (SELECT DISTINCT id_animal, centro, dia FROM visits WHERE f IN ('Consulta', 'Consultas')
        AND centro IS NOT NULL) c
)
SELECT centro, strftime(dia, '%Y-%m') AS periodo, count(*) AS consultas, count(wait) AS com_retorno,
       count(wait) / count(*) AS taxa, avg(wait) AS dias_medios
FROM waits
GROUP BY ALL
