SELECT centro, documento, data_criacao, cod_produto, classificacao, hora
FROM ({{prepare_sales}})
WHERE classificacao = 'Clinica'
