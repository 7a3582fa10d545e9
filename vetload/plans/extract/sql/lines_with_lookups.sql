SELECT l.id, numero_produto,
       (SELECT sigla FROM companies c WHERE c.id = l.id_empresa) AS centro,
       (SELECT cep FROM pet_owners o WHERE o.numero = l.numero_cliente) AS cep_cliente,
       (SELECT bairro_morada FROM pet_owners o WHERE o.numero = l.numero_cliente) AS bairro_cliente,
       (SELECT cart.data_criacao FROM cart_lines cart WHERE cart.id = l.id_linha_carrinho) AS data_execucao
FROM ({{invoiced_lines}}) l
