SELECT classificacao, centro, periodo, kept.contagem AS linhas, merged.contagem,
       (kept.total_horas - merged.total_horas)::DOUBLE AS horas_perdidas
FROM (WITH fact AS ({{qualifying_lines}}) {{monthly_fact}}) kept
JOIN (WITH fact AS ({{sales_extract}}) {{monthly_fact}}) merged USING (classificacao, centro, periodo)
WHERE kept.contagem <> merged.contagem
