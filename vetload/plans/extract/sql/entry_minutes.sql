SELECT id, data_criacao, date_trunc('minute', data_criacao + INTERVAL 30001 MILLISECOND) AS minuto,
       month(minuto) <> month(data_criacao) AS muda_de_mes
FROM invoice_headers
