WITH known AS (
    SELECT * FROM ({{hospital_stays}}) WHERE numero_animal IS NOT NULL AND unidade IS NOT NULL
           AND data_entrada IS NOT NULL
),
midnights AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-06-16', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT unidade, tipo_zona FROM known)
)
SELECT m.unidade, m.tipo_zona, midnight::DATE AS dia, count(DISTINCT s.numero_animal) AS animais
FROM midnights m
LEFT JOIN known s ON s.unidade = m.unidade AND s.tipo_zona = m.tipo_zona
    AND s.data_entrada <= midnight AND coalesce(s.data_saida, 'infinity') > midnight
GROUP BY ALL
