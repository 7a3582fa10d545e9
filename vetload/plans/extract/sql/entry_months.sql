SELECT id, data_criacao, year(data_criacao)::INT AS ano, month(data_criacao)::INT AS mes FROM ({{valid_invoices}})
