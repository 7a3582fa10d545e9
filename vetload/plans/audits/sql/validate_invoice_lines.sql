SELECT l.id_cabecalho, l.tipo_linha, l.numero_produto, l.quantidade, l.pv, l.valor_total, l.sub_total_descontos,
       concat_ws(',',
           CASE WHEN h.id IS NULL THEN 'cabecalho' END,
           CASE WHEN tipo_linha = 'P' AND p.numero IS NULL THEN 'produto' END,
           CASE WHEN tipo_linha = 'P' AND coalesce(quantidade, 0) <= 0 THEN 'quantidade' END,
           CASE WHEN tipo_linha = 'P' AND coalesce(pv, -1) < 0 THEN 'preco' END,
           CASE WHEN tipo_linha = 'P' AND (valor_total IS NULL
                OR abs(valor_total + coalesce(sub_total_descontos, 0) - pv * quantidade) > 0.01) THEN 'total' END
       ) AS motivos
FROM invoice_lines l
LEFT JOIN invoice_headers h ON h.id = l.id_cabecalho
LEFT JOIN products p ON p.numero = l.numero_produto
WHERE motivos <> ''
