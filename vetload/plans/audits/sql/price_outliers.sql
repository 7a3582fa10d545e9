WITH priced AS (SELECT * FROM ({{invoiced_lines}}) WHERE numero_produto IS NOT NULL AND pv > 0),
usual AS (
    SELECT numero_produto, list_sort(list(pv))[(count(*) + 1) // 2] AS mediana
    FROM priced GROUP BY numero_produto HAVING count(*) >= 5
)
SELECT id AS id_cabecalho, numero_produto, pv, mediana, pv::DOUBLE / mediana::DOUBLE AS razao
FROM priced JOIN usual USING (numero_produto)
WHERE pv > 5 * mediana OR 5 * pv < mediana
