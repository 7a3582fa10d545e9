SELECT tabela, count(DISTINCT centro) AS centros, min(periodo) AS primeiro_periodo, max(periodo) AS ultimo_periodo,
       sum(valor) AS total
FROM ({{class_report_export}})
GROUP BY tabela
