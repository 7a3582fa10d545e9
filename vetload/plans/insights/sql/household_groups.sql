WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT DISTINCT numero_cliente, numero_animal FROM ({{valid_invoices}})
        WHERE numero_cliente IS NOT NULL AND numero_animal IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY numero_cliente) <= 20
),
links AS (SELECT DISTINCT a.numero_cliente AS a, b.numero_cliente AS b FROM pairs a JOIN pairs b USING (numero_animal)),
reached(a, b) AS (FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
members AS (SELECT a AS numero_cliente, min(b) AS domicilio FROM reached GROUP BY a)
SELECT numero_cliente, domicilio, clientes, animais
FROM members
JOIN (
    SELECT domicilio, count(DISTINCT numero_cliente) AS clientes, count(DISTINCT numero_animal) AS animais
    FROM members JOIN pairs USING (numero_cliente)
    GROUP BY domicilio
) USING (domicilio)
