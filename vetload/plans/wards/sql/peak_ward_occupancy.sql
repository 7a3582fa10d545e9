WITH held AS (
    SELECT DISTINCT * FROM ({{hospital_stays}}) WHERE unidade IS NOT NULL
           AND coalesce(data_saida, 'infinity') > data_entrada
),
levels AS (
    SELECT t.unidade, t.tipo_zona, t.data_entrada AS pico_em, count(*) AS pico
    FROM (SELECT DISTINCT unidade, tipo_zona, data_entrada FROM held) t
    JOIN held s ON s.unidade = t.unidade AND s.tipo_zona = t.tipo_zona
        AND s.data_entrada <= t.data_entrada AND coalesce(s.data_saida, 'infinity') > t.data_entrada
    GROUP BY ALL
)
SELECT unidade, tipo_zona, estadias, abertas, pico, pico_em
FROM levels
JOIN (SELECT unidade, tipo_zona, count(*) AS estadias, count(*) - count(data_saida) AS abertas FROM held GROUP BY ALL)
    USING (unidade, tipo_zona)
QUALIFY row_number() OVER (PARTITION BY unidade, tipo_zona ORDER BY pico DESC, pico_em) = 1
