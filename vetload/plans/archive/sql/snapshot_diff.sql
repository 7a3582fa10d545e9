WITH pairs AS ({{snapshot_pairs}}),
rows_before AS (
    SELECT later, s.* EXCLUDE (linha, arquivo, gravado_em, ano_doc, mes_doc)
    FROM saved_extracts s JOIN pairs ON arquivo = earlier
),
rows_after AS (
    SELECT later, s.* EXCLUDE (linha, arquivo, gravado_em, ano_doc, mes_doc)
    FROM saved_extracts s JOIN pairs ON arquivo = later
),
marks AS (
    SELECT later, documento, 'new' AS mark FROM (FROM rows_after EXCEPT ALL FROM rows_before)
    UNION ALL SELECT later, documento, 'gone' FROM (FROM rows_before EXCEPT ALL FROM rows_after)
    UNION ALL SELECT later, documento, 'before' FROM rows_before
    UNION ALL SELECT later, documento, 'after' FROM rows_after
)
SELECT later AS arquivo, documento,
       CASE WHEN NOT bool_or(mark = 'before') THEN 'nova' WHEN NOT bool_or(mark = 'after') THEN 'removida'
            ELSE 'alterada' END AS mudanca,
       count(*) FILTER (mark = 'new') AS linhas_novas, count(*) FILTER (mark = 'gone') AS linhas_removidas
FROM marks
GROUP BY later, documento
HAVING linhas_novas + linhas_removidas > 0
