SELECT nivel, id, descricao,
       (SELECT count(*) FROM invoice_lines l JOIN products p ON p.numero = l.numero_produto
        WHERE l.tipo_linha = 'P' AND g.id = if(g.nivel = 'secao', p.id_seccao, p.id_familia)) AS linhas
FROM product_groups g
WHERE nivel = 'secao' AND regexp_matches(lower(descricao), 'cardiologia|imagem')
   OR nivel = 'familia' AND regexp_matches(lower(descricao), 'cirurgia|retorno|consulta')
