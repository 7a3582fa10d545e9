SELECT linha,
       coalesce(try_cast(trunc(try_cast(regexp_extract(ano_doc, number, 1) AS DOUBLE)) AS INT), 2023) AS ano,
       coalesce(try_cast(trunc(try_cast(regexp_extract(mes_doc, number, 1) AS DOUBLE)) AS INT), 1) AS mes
FROM saved_extracts, (SELECT '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$' AS number)
