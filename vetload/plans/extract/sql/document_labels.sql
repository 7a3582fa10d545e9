SELECT id, documento || ' ' || serie || '/' || numero AS documento FROM invoice_headers
