SELECT dt_documento[7:10] || '-' || dt_documento[4:5] AS mes_documento, count(*) AS linhas,
       sum(hora)::DOUBLE AS total_horas, sum(valor_venda) AS valor_venda,
       min(carga) AS primeira_carga, max(carga) AS ultima_carga
FROM (
    SELECT *, CASE WHEN data_criacao >= '2025-04-01' THEN 3 WHEN data_criacao >= '2025-01-01' THEN 2 ELSE 1 END AS carga
    FROM ({{prepare_sales}})
)
GROUP BY 1
