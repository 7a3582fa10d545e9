WITH months AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT * FROM ({{hospital_stays}}) WHERE unidade IS NOT NULL AND data_entrada IS NOT NULL)
),
pieces AS (
    SELECT *, epoch_us(least(coalesce(data_saida, 'infinity'), first_day + INTERVAL 1 MONTH,
           TIMESTAMP '2025-06-16 12:00:00'))
              - epoch_us(greatest(data_entrada, first_day)) AS micros
    FROM months
)
SELECT unidade, tipo_zona, strftime(first_day, '%Y-%m') AS periodo, count(*) AS estadias,
       count(*) FILTER (date_trunc('month', data_entrada) = first_day) AS entradas, sum(micros) / 3.6e9 AS total_horas
FROM pieces
WHERE micros > 0
GROUP BY ALL
