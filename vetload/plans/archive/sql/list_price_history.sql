WITH changes AS (
    SELECT centro, cod_produto, arquivo, max(pvp1) AS price
    FROM saved_extracts
    WHERE centro IS NOT NULL AND cod_produto IS NOT NULL AND pvp1 IS NOT NULL
    GROUP BY centro, cod_produto, arquivo
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY centro, cod_produto ORDER BY arquivo)
)
SELECT centro, cod_produto, row_number() OVER versions::INT AS versao, price AS pvp1,
       arquivo AS desde, lead(arquivo) OVER versions AS ate
FROM changes
WINDOW versions AS (PARTITION BY centro, cod_produto ORDER BY arquivo)
