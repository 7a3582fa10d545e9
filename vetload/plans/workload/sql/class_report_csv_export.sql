SELECT * REPLACE (replace(replace(tabela, '_Contagem', '_contagem'), '_Horas', '_horas') AS tabela)
FROM ({{class_report_export}})
