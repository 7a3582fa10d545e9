SELECT linha, dia_documento AS dt_documento, data_criacao, year(data_criacao)::INT AS ano,
       month(data_criacao)::INT AS mes, strftime(data_criacao, '%Y-%m') AS periodo
FROM ({{dated_archive}})
