WITH fates AS (
    SELECT CASE WHEN h.id IS NULL THEN 1
                WHEN l.tipo_linha IS DISTINCT FROM 'P' THEN 2
                WHEN h.documento IS DISTINCT FROM 'FAT' THEN 3
                WHEN coalesce(h.estado, 'A') = 'A' THEN 4
                WHEN (h.data_documento BETWEEN '2023-01-01' AND '2025-06-16 12:00:00') IS NOT TRUE THEN 5
                WHEN price.id_centro IS NULL THEN 6
                WHEN p.servico IS NOT TRUE THEN 7
           END AS ordem
    FROM invoice_lines l
    LEFT JOIN invoice_headers h ON h.id = l.id_cabecalho
    LEFT JOIN centre_prices price ON price.numero_produto = l.numero_produto AND price.id_centro = h.id_centro
    LEFT JOIN ({{catalogue}}) p ON p.numero_produto = l.numero_produto
    UNION ALL SELECT 8 FROM (({{qualifying_lines}}) EXCEPT ALL ({{sales_extract}}))
    UNION ALL SELECT 9 FROM ({{sales_extract}})
)
SELECT stages.ordem, etapa, count(fates.ordem) AS linhas
FROM (VALUES (1, 'cabecalho'), (2, 'tipo_linha'), (3, 'documento'), (4, 'estado'), (5, 'data'), (6, 'preco'),
             (7, 'servico'), (8, 'repetida'), (9, 'extraida')) stages(ordem, etapa)
LEFT JOIN fates ON fates.ordem = stages.ordem
GROUP BY ALL
