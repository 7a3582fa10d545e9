SELECT h.*, l.numero_produto, l.numero_animal AS animal_da_linha, l.quantidade, l.pv,
       l.valor_total AS valor_venda, l.sub_total_descontos, l.id_linha_carrinho
FROM ({{valid_invoices}}) h
JOIN invoice_lines l ON l.id_cabecalho = h.id
WHERE l.tipo_linha = 'P'
