SELECT id, strftime(data_documento, '%d-%m-%Y') AS dt_documento,
       strftime(data_criacao, '%Y-%m-%d %H:%M:%S') AS data_criacao
FROM invoice_headers
