-- Annulled work, newest first: an example for the database, with the four columns that the workload report needs.
-- LIKE is used for the codes because "=" would ignore trailing spaces.
SELECT company.sigla AS "Centro",
       secao.descricao AS "Secao",
       familia.descricao AS "Familia",
       header.data_criacao AS "DataCriacao"
FROM invoice_headers AS header
JOIN invoice_lines AS line ON line.id_cabecalho = header.id
LEFT JOIN companies AS company ON company.id = header.id_empresa
LEFT JOIN products AS product ON product.numero = line.numero_produto
LEFT JOIN product_groups AS secao ON secao.id = product.id_seccao AND secao.nivel LIKE 'secao'
LEFT JOIN product_groups AS familia ON familia.id = product.id_familia AND familia.nivel LIKE 'familia'
WHERE header.documento LIKE 'FAT' AND header.estado LIKE 'A' AND line.tipo_linha LIKE 'P'
ORDER BY header.data_criacao DESC;
