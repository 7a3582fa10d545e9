-- The rows of "fact" with the section, family and centre that the rules see.
SELECT fact.*,
       regexp_replace(coalesce(secao, ''), edges, '', 'g') AS s,
       regexp_replace(coalesce(familia, ''), edges, '', 'g') AS f,
       regexp_replace(coalesce(centro, ''), edges, '', 'g') AS c
FROM fact, (SELECT '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$' AS edges)
