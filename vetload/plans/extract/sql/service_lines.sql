SELECT id_cabecalho AS id, numero_produto, quantidade, valor_total AS valor_venda
FROM invoice_lines
WHERE tipo_linha = 'P' AND numero_produto IN (SELECT numero_produto FROM ({{catalogue}}) WHERE servico)
