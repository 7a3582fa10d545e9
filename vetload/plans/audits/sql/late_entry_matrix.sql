SELECT c.sigla AS centro, strftime(data_documento, '%Y-%m') AS periodo_documento,
       strftime(data_criacao, '%Y-%m') AS periodo_criacao, count(*) AS faturas,
       avg(data_criacao::DATE - data_documento::DATE) AS atraso_medio,
       max(data_criacao::DATE - data_documento::DATE)::INT AS atraso_maximo
FROM ({{valid_invoices}}) h
LEFT JOIN companies c ON c.id = h.id_empresa
GROUP BY ALL
