WITH RECURSIVE spellings AS (
    SELECT bairro, count(*) AS clientes FROM ({{owner_neighbourhoods}}) WHERE bairro IS NOT NULL GROUP BY bairro
),
shortened AS (
    SELECT bairro, place, bairro[:place - 1] || bairro[place + 1:] AS rest
    FROM (SELECT bairro, unnest(generate_series(1, length(bairro))) AS place FROM spellings WHERE length(bairro) >= 8)
),
edits AS (
    SELECT x.bairro AS a, y.bairro AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT x.bairro, y.bairro FROM shortened x JOIN spellings y ON y.bairro = x.rest AND length(y.bairro) >= 8
),
links AS (FROM edits UNION SELECT b, a FROM edits),
reached(a, b) AS (
    SELECT bairro, bairro FROM spellings UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT own.bairro, own.clientes, first(other.bairro ORDER BY other.clientes DESC, other.bairro) AS canonico,
       sum(other.clientes)::BIGINT AS clientes_grupo
FROM reached JOIN spellings own ON own.bairro = a JOIN spellings other ON other.bairro = b
GROUP BY own.bairro, own.clientes
