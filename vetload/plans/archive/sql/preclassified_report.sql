WITH fact AS (SELECT *, secao AS classificacao FROM ({{restored_snapshot}}) WHERE secao IS NOT NULL),
classed AS ({{trimmed_labels}}),
totals AS (
    SELECT classificacao, regexp_replace(classificacao[:15], '[/\\]', '_', 'g') AS stem,
           count(*) AS contagem, sum(hora)::DOUBLE AS total_horas
    FROM ({{standard_hours}})
    GROUP BY classificacao
)
SELECT classificacao, contagem, total_horas, stem || '_Contagem' AS tabela_contagem, stem || '_Horas' AS tabela_horas,
       EXISTS (SELECT 1 FROM totals other WHERE other.stem = t.stem
           AND other.classificacao <> t.classificacao) AS colide
FROM totals t
