WITH report AS ({{workload_report}})
SELECT c.centro, p.periodo,
       coalesce(sum(r.contagem), 0)::BIGINT AS contagem, coalesce(sum(r.total_horas), 0) AS total_horas
FROM (SELECT DISTINCT centro FROM report) c
JOIN (SELECT DISTINCT periodo FROM report) p ON true
LEFT JOIN report r ON r.centro = c.centro AND r.periodo = p.periodo
GROUP BY ALL
