SELECT linha, arquivo, centro, documento, data_criacao, cod_produto, hora
FROM ({{classified_archive}})
WHERE classificacao = 'Imagem'
  AND arquivo = (SELECT arg_max(arquivo, posicao) FROM ({{snapshot_catalog}}) WHERE posicao <= 2)
