WITH used AS (
    SELECT serie, numero, count(*) AS uses, lead(numero) OVER (PARTITION BY serie ORDER BY numero) AS following
    FROM invoice_headers
    WHERE documento = 'FAT' AND serie IS NOT NULL AND numero IS NOT NULL
    GROUP BY serie, numero
)
SELECT serie, 'falta' AS tipo, numero + 1 AS inicio, following - 1 AS fim, following - numero - 1 AS quantidade
FROM used WHERE following - 1 > numero
UNION ALL
SELECT serie, 'repetido', numero, numero, uses FROM used WHERE uses > 1
