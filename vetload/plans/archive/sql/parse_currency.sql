WITH texts AS (
    SELECT linha, valor_venda AS plain,
           if(contains(valor_venda, ','), replace(valor_venda, '.', ''), valor_venda) AS grouped,
           '^[\pZ\x09-\x0d\x1c-\x1f\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\x09-\x0d\x1c-\x1f\x85]*$' AS number
    FROM saved_extracts
)
SELECT linha,
       coalesce(try_cast(regexp_extract(replace(replace(plain, ',', '.'), 'R$', ''), number, 1) AS DECIMAL(19, 4)), 0)
           AS valor,
       coalesce(try_cast(regexp_extract(replace(replace(grouped, ',', '.'), 'R$', ''), number, 1) AS DECIMAL(19, 4)), 0)
           AS valor_milhar
FROM texts
