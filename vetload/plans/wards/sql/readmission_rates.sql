WITH episodes AS ({{care_episodes}}),
discharges AS (
    SELECT *, EXISTS (
        SELECT 1 FROM episodes later
        WHERE later.numero_animal = e.numero_animal AND later.inicio > e.inicio
            AND later.inicio <= e.fim + INTERVAL 720 HOUR
    ) AS readmitted
    FROM episodes e
    WHERE fim IS NOT NULL
)
SELECT unidade, teve_uti, strftime(fim, '%Y-%m') AS periodo, count(*) AS altas,
       count(*) FILTER (readmitted) AS reinternacoes, reinternacoes / altas AS taxa
FROM discharges
GROUP BY 1, 2, 3
