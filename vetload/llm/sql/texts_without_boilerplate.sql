WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
), threshold AS (
    SELECT greatest(3, least(5, count(DISTINCT source))) AS min_sites FROM documents
), marked AS (
    SELECT *, core <> '' AND count(DISTINCT source) OVER (PARTITION BY core) >= min_sites AS shared
    FROM trimmed, threshold
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), ''), NULL) AS text,
    count(line) AS n_lines, count(*) FILTER (shared) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
