SELECT arquivo, coluna, row_number() OVER (PARTITION BY arquivo, coluna ORDER BY linha)::INT AS posicao, linha, valor
FROM saved_extracts UNPIVOT (valor FOR coluna IN (dt_documento, data_criacao, valor_venda, ano_doc, mes_doc))
QUALIFY posicao <= 5
