WITH report AS ({{workload_report_from_snapshot}}),
periods AS (
    SELECT DISTINCT classificacao, periodo,
           dense_rank() OVER (PARTITION BY classificacao ORDER BY periodo)::INT AS coluna
    FROM report
),
cells AS (
    SELECT classificacao, centro, periodo, coluna, coalesce(contagem, 0) AS contagem, coalesce(total_horas, 0) AS horas
    FROM (SELECT DISTINCT classificacao, centro FROM report)
    JOIN periods USING (classificacao)
    LEFT JOIN report USING (classificacao, centro, periodo)
)
SELECT classificacao[:15] || '_Contagem' AS tabela, centro, periodo, coluna, contagem::DOUBLE AS valor FROM cells
UNION ALL
SELECT classificacao[:15] || '_Horas', centro, periodo, coluna, horas FROM cells
