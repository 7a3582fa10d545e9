WITH targets AS (
    SELECT 'id_cabecalho' AS coluna, id AS alvo FROM invoice_headers
    UNION ALL SELECT 'numero_produto', numero FROM products
    UNION ALL SELECT 'numero_animal', numero FROM animals
    UNION ALL SELECT 'id_linha_carrinho', id FROM cart_lines
    UNION ALL SELECT 'numero_cliente', numero FROM pet_owners
    UNION ALL SELECT unnest(['id_empresa', 'id_centro']), id FROM companies
    UNION ALL SELECT 'id_zona', id FROM care_zones
),
pointers AS (
    SELECT 'invoice_lines' AS tabela,
           unnest(['id_cabecalho', 'numero_produto', 'numero_animal', 'id_linha_carrinho']) AS coluna
    UNION ALL SELECT 'invoice_headers', unnest(['numero_cliente', 'numero_animal', 'id_empresa', 'id_centro'])
    UNION ALL SELECT 'stays', unnest(['numero_animal', 'id_centro', 'id_zona'])
),
cells AS (SELECT *, count(*) OVER (PARTITION BY tabela, coluna, valor) AS grupo FROM ({{integer_cells}}))
SELECT p.tabela, p.coluna, count(grupo) AS linhas, count(grupo) - count(valor) AS nulos,
       count(valor) FILTER (alvo IS NULL) AS orfaos, count(DISTINCT valor) FILTER (alvo IS NULL) AS chaves_orfas,
       coalesce(max(grupo) FILTER (valor IS NOT NULL), 0) AS maior_grupo
FROM pointers p
LEFT JOIN cells c ON c.tabela = p.tabela AND c.coluna = p.coluna
LEFT JOIN targets t ON t.coluna = p.coluna AND t.alvo = c.valor
GROUP BY ALL
