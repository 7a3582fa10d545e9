WITH pairs AS ({{snapshot_pairs}}),
reports AS ({{snapshot_reports}}),
a AS (SELECT later, r.* FROM reports r JOIN pairs ON arquivo = earlier),
b AS (SELECT later, r.* FROM reports r JOIN pairs ON arquivo = later SEMI JOIN a USING (later, periodo))
SELECT later AS arquivo, classificacao, centro, periodo,
       coalesce(a.contagem, 0) AS contagem_antes, coalesce(b.contagem, 0) AS contagem,
       coalesce(a.horas, 0)::DOUBLE AS horas_antes, coalesce(b.horas, 0)::DOUBLE AS total_horas
FROM a FULL JOIN b USING (later, classificacao, centro, periodo)
WHERE a.contagem IS DISTINCT FROM b.contagem OR a.horas <> b.horas
