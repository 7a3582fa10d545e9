SELECT * EXCLUDE (tipo_linha, tipo, estado, data_documento, servico, entrada, execucao)
FROM ({{priced_lines}})
WHERE tipo_linha = 'P' AND tipo = 'FAT' AND estado <> 'A' AND servico
  AND data_documento BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-06-16 12:00:00'
