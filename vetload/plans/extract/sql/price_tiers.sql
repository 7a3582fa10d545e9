SELECT id, numero_produto, quantidade, clube, if(clube, pvp4, pvp1) AS pvp1
FROM ({{invoiced_lines}})
JOIN centre_prices USING (numero_produto, id_centro)
JOIN ({{catalogue}}) USING (numero_produto)
