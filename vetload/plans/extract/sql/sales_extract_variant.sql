SELECT DISTINCT * EXCLUDE (tipo_linha, tipo, estado, data_documento, servico, entrada, execucao, documento)
       REPLACE (date_trunc('minute', entrada + INTERVAL 30001 MILLISECOND) AS data_criacao, execucao AS data_execucao)
FROM ({{priced_lines}})
WHERE tipo_linha = 'P' AND tipo = 'FAT' AND estado <> 'A' AND (servico OR secao ILIKE '%anestesia%')
  AND data_documento BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-06-16'
