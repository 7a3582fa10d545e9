-- Every line that has a header, a product and a price row, with its codes and its lookups.
SELECT l.tipo_linha, h.documento AS tipo, h.estado, h.data_documento, p.servico,
       h.data_criacao AS entrada, cart.data_criacao AS execucao,
       company.sigla AS centro,
       strftime(h.data_documento, '%d-%m-%Y') AS dt_documento,
       h.documento || ' ' || h.serie || '/' || h.numero AS documento,
       strftime(h.data_criacao, '%Y-%m-%d %H:%M:%S') AS data_criacao,
       h.numero_cliente AS id_cliente, customer.cep AS cep_cliente, customer.bairro_morada AS bairro_cliente,
       CASE WHEN h.numero_animal IN (SELECT numero FROM animals) THEN h.numero_animal ELSE l.numero_animal END
           AS id_animal,
       p.secao, p.familia, p.sub_familia, p.cod_produto, p.produto,
       l.quantidade, l.pv AS preco_venda, l.valor_total AS valor_venda,
       if(p.clube, price.pvp4, price.pvp1) AS pvp1,
       l.sub_total_descontos AS desconto_rs,
       (if(p.clube, price.pvp4, price.pvp1) * l.quantidade)::DECIMAL(32, 7) AS valor_total,
       strftime(cart.data_criacao, '%Y-%m-%d %H:%M:%S') AS data_execucao
FROM invoice_lines l
JOIN invoice_headers h ON h.id = l.id_cabecalho
JOIN ({{catalogue}}) p ON p.numero_produto = l.numero_produto
JOIN centre_prices price ON price.numero_produto = l.numero_produto AND price.id_centro = h.id_centro
LEFT JOIN companies company ON company.id = h.id_empresa
LEFT JOIN pet_owners customer ON customer.numero = h.numero_cliente
LEFT JOIN cart_lines cart ON cart.id = l.id_linha_carrinho
