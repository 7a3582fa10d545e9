WITH texts AS (
    SELECT row_number() OVER () AS text_id, doc_id, CAST(item_id AS VARCHAR) AS item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT text_id, doc_id, item, least(len(words), 10) AS width, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM texts
), grams AS (
    -- The ten words from each place on, or all that are left.
    SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS gram
    FROM words
), windows AS (
    SELECT item, width, gram AS wanted FROM grams WHERE doc_id IS NULL AND len(gram) = width
), offered AS (
    SELECT doc_id, place, gram[:widths.width] AS wanted
    FROM grams, (SELECT DISTINCT width FROM windows) AS widths
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM offered JOIN windows USING (wanted))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
