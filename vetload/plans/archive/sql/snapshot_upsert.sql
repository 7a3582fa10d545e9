SELECT linha, arquivo, documento, cod_produto, valor_total,
       min(arquivo) OVER (PARTITION BY documento) AS primeiro_arquivo,
       arquivo = (SELECT max(arquivo) FROM saved_extracts) AS ativo
FROM saved_extracts
WHERE documento IS NOT NULL
QUALIFY arquivo = max(arquivo) OVER (PARTITION BY documento)
