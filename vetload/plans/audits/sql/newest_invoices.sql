SELECT row_number() OVER (ORDER BY data_criacao DESC NULLS LAST, id DESC)::INT AS posicao,
       id, documento, serie, numero, estado, data_criacao
FROM invoice_headers
QUALIFY posicao <= 5
