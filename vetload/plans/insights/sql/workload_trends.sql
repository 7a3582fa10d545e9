WITH report AS (SELECT * FROM ({{workload_report}}) WHERE periodo BETWEEN '2023-01' AND '2025-06'),
months AS (
    SELECT *, strftime(unnest(generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)),
           '%Y-%m') AS periodo
    FROM (SELECT DISTINCT classificacao, centro FROM report)
),
filled AS (SELECT months.*, coalesce(total_horas, 0) AS total_horas
    FROM months LEFT JOIN report USING (classificacao, centro, periodo))
SELECT *,
       lag(total_horas) OVER series AS horas_mes_anterior,
       lag(total_horas, 12) OVER series AS horas_ano_anterior,
       total_horas / nullif(horas_ano_anterior, 0) AS razao_anual,
       avg(total_horas) OVER (series ROWS 2 PRECEDING) AS media_3m,
       sum(total_horas) OVER (PARTITION BY classificacao, centro, periodo[:4] ORDER BY periodo) AS acumulado_ano
FROM filled
WINDOW series AS (PARTITION BY classificacao, centro ORDER BY periodo)
