WITH usable AS (
    SELECT DISTINCT *, coalesce(data_saida, 'infinity') AS ends FROM ({{hospital_stays}})
    WHERE numero_animal IS NOT NULL AND ends >= data_entrada
),
starts AS (
    SELECT DISTINCT numero_animal, data_entrada AS inicio
    FROM usable s
    WHERE NOT EXISTS (
        SELECT 1 FROM usable earlier
        WHERE earlier.numero_animal = s.numero_animal AND earlier.data_entrada < s.data_entrada
          AND earlier.ends >= s.data_entrada - INTERVAL 6 HOUR
    )
)
SELECT s.numero_animal, inicio, nullif(max(ends), 'infinity') AS fim, count(*) AS estadias,
       bool_or(tipo_zona = 'UTI') AS teve_uti, first(unidade ORDER BY data_entrada, unidade NULLS LAST) AS unidade
FROM usable s
ASOF JOIN starts ON starts.numero_animal = s.numero_animal AND s.data_entrada >= starts.inicio
GROUP BY s.numero_animal, inicio
