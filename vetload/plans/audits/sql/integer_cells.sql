SELECT 'invoice_headers' AS tabela, coluna, valor FROM invoice_headers
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (id, numero, numero_cliente, numero_animal, id_empresa, id_centro))
UNION ALL SELECT 'invoice_lines', coluna, valor FROM invoice_lines
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (id_cabecalho, numero_produto, numero_animal, id_linha_carrinho))
UNION ALL SELECT 'stays', coluna, valor FROM stays
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (numero_animal, id_centro, id_zona))
UNION ALL SELECT 'products', coluna, valor FROM products
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (numero, id_familia, id_seccao, id_sub_familia))
UNION ALL SELECT 'saved_extracts', coluna, valor FROM saved_extracts
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (linha, id_cliente, id_animal))
