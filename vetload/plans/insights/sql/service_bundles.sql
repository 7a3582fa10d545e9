WITH contents AS (SELECT DISTINCT id, numero_produto AS item FROM ({{invoiced_lines}}) WHERE item IS NOT NULL),
everything AS (SELECT count(DISTINCT id) AS baskets, greatest(3, count(DISTINCT id) / 2000) AS enough FROM contents),
shares AS (SELECT item, count(*) / (SELECT baskets FROM everything) AS share FROM contents GROUP BY item),
pairs AS (
    SELECT id, x.item AS a, y.item AS b
    FROM contents x JOIN contents y USING (id)
    WHERE x.item < y.item
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (SELECT enough FROM everything)
),
sets AS (
    SELECT a, b, NULL AS c, count(*) AS faturas FROM pairs GROUP BY a, b
    UNION ALL
    SELECT a, b, item, count(*) FROM pairs JOIN contents USING (id) WHERE item > b GROUP BY a, b, item
)
SELECT a AS produto_a, b AS produto_b, c AS produto_c, faturas, faturas / baskets AS suporte,
       faturas / baskets / (SELECT product(share) FROM shares WHERE item IN (a, b, c)) AS lift
FROM sets, everything
WHERE faturas >= enough
