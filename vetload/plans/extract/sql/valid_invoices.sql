SELECT * FROM invoice_headers WHERE documento = 'FAT' AND estado <> 'A'
