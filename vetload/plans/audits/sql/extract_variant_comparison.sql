SELECT classificacao, centro, periodo,
       coalesce(a.contagem, 0) AS contagem, coalesce(a.total_horas, 0) AS total_horas,
       coalesce(b.contagem, 0) AS contagem_variante, coalesce(b.total_horas, 0)::DOUBLE AS horas_variante
FROM ({{workload_report}}) a
FULL JOIN (WITH fact AS ({{sales_extract_variant}}) {{monthly_fact}}) b USING (classificacao, centro, periodo)
