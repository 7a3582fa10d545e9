SELECT classificacao, centro, ano, coalesce(COLUMNS('m\d\d'), 0), total_horas
FROM (
    SELECT classificacao, centro, ano, 'm' || periodo[6:] AS coluna, total_horas AS horas,
           sum(total_horas) OVER (PARTITION BY classificacao, centro, ano) AS total_horas
    FROM ({{workload_report}})
)
PIVOT (sum(horas) FOR coluna IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
