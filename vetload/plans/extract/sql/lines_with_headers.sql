SELECT id, numero_produto, data_documento, numero_cliente, quantidade, valor_venda FROM ({{invoiced_lines}})
