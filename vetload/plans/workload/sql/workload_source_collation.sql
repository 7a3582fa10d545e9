WITH fact AS (
    SELECT DISTINCT * EXCLUDE (tipo_linha, tipo, estado, data_documento, servico, entrada, execucao)
    FROM ({{priced_lines}})
    WHERE regexp_full_match(tipo_linha, '[Pp] *') AND regexp_full_match(tipo, '[Ff][Aa][Tt] *')
      AND NOT regexp_full_match(estado, '[Aa] *') AND servico
      AND data_documento BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-06-16 12:00:00'
)
SELECT * REPLACE (total_horas::DOUBLE AS total_horas) FROM ({{monthly_fact}})
