SELECT id, numero_produto, id_centro, pvp1, pvp4
FROM ({{invoiced_lines}})
LEFT JOIN centre_prices USING (numero_produto, id_centro)
