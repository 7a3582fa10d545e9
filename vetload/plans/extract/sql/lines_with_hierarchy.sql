SELECT id_cabecalho AS id, numero_produto, secao, familia, sub_familia, cod_produto, produto
FROM invoice_lines
LEFT JOIN ({{catalogue}}) USING (numero_produto)
WHERE tipo_linha = 'P'
