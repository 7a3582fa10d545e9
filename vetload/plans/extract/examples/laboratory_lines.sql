-- Laboratory lines of valid invoices: an example of a custom extract, in Spark SQL.
SELECT line.id_cabecalho,
       company.sigla AS centro,
       header.data_criacao,
       product.codigo AS cod_produto,
       line.quantidade,
       line.valor_total AS valor_venda
FROM invoice_lines AS line
JOIN products AS product ON product.numero = line.numero_produto
JOIN product_groups AS section ON section.id = product.id_seccao AND section.nivel = 'secao'
JOIN invoice_headers AS header ON header.id = line.id_cabecalho
LEFT JOIN companies AS company ON company.id = header.id_empresa
WHERE line.tipo_linha = 'P'
  AND section.descricao ILIKE '%Laboratório%'
  AND header.documento = 'FAT'
  AND header.estado <> 'A'
  AND header.data_documento BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ);
