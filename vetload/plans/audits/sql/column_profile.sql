WITH texts AS (
    SELECT 'invoice_headers' AS tabela, coluna, valor FROM invoice_headers
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (documento, serie, estado))
    UNION ALL SELECT 'invoice_lines', 'tipo_linha', tipo_linha FROM invoice_lines
    UNION ALL SELECT 'products', coluna, valor FROM products
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (codigo, descricao))
    UNION ALL SELECT 'saved_extracts', coluna, valor FROM saved_extracts
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (
            arquivo, centro, dt_documento, documento, data_criacao, cep_cliente, bairro_cliente,
            secao, familia, sub_familia, cod_produto, produto, valor_venda, ano_doc, mes_doc))
)
SELECT tabela, coluna, count(*) AS linhas, count(*) - count(valor) AS nulos,
       min(valor) AS minimo, max(valor) AS maximo, NULL::BIGINT AS distintos,
       CASE WHEN nulos > 0 THEN 'float32'
            WHEN minimo >= 0 THEN
                coalesce('uint' || list_filter([8, 16, 32], lambda bits: maximo < 2 ** bits - 1)[1], 'int64')
            ELSE coalesce('int' || list_filter([8, 16, 32],
                lambda bits: minimo > -(2 ** (bits - 1)) AND maximo < 2 ** (bits - 1) - 1)[1], 'int64')
       END AS rotulo
FROM ({{integer_cells}})
WHERE tabela <> 'stays'
GROUP BY tabela, coluna
UNION ALL
SELECT tabela, coluna, count(*), count(*) - count(valor), NULL, NULL, count(DISTINCT valor),
       if(count(DISTINCT valor) < count(*) / 2, 'category', 'object')
FROM texts
GROUP BY tabela, coluna
