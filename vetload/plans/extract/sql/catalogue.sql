WITH labelled AS (
    SELECT p.numero AS numero_produto,
           (SELECT g.descricao FROM product_groups g WHERE g.nivel = 'secao' AND g.id = p.id_seccao) AS secao,
           (SELECT g.descricao FROM product_groups g WHERE g.nivel = 'familia' AND g.id = p.id_familia) AS familia,
           (SELECT g.descricao FROM product_groups g WHERE g.nivel = 'sub_familia' AND g.id = p.id_sub_familia)
               AS sub_familia,
           p.codigo AS cod_produto,
           p.descricao AS produto
    FROM products p
)
SELECT *,
       coalesce(produto ILIKE '%clube%', false) AS clube,
       coalesce(regexp_matches(lower(secao), 'cardiologia|imagem')
                OR regexp_matches(lower(familia), 'cirurgia|retorno|consulta'), false) AS servico
FROM labelled
