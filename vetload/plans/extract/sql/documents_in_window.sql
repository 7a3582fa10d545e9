SELECT * FROM invoice_headers WHERE data_documento BETWEEN TIMESTAMP '2023-01-01' AND current_localtimestamp()
