WITH invoiced AS (
    SELECT numero_cliente, data_criacao, min(data_criacao) OVER (PARTITION BY numero_cliente) AS joined
    FROM ({{valid_invoices}})
    WHERE numero_cliente IS NOT NULL AND data_criacao IS NOT NULL
),
cohorts AS (
    SELECT strftime(joined, '%Y-%m') AS coorte, date_diff('month', joined, data_criacao)::INT AS meses,
           count(DISTINCT numero_cliente) AS clientes
    FROM invoiced
    GROUP BY ALL
)
SELECT later.*, start.clientes AS tamanho, later.clientes / start.clientes AS taxa
FROM cohorts later JOIN cohorts start ON start.coorte = later.coorte AND start.meses = 0
