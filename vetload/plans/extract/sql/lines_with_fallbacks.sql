SELECT id, numero_produto, if(numero_animal IN (FROM animals), numero_animal, animal_da_linha) AS id_animal,
       coalesce(valor_venda, 0) AS valor_venda
FROM ({{invoiced_lines}})
