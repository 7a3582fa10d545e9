WITH saved AS (
    SELECT a.* REPLACE (cut.texto AS data_criacao)
    FROM ({{drop_timezones}}) a JOIN ({{strip_zone_suffix}}) cut USING (linha)
)
SELECT linha, gravado_em, dt_documento, data_criacao, strftime(data_execucao, '%Y-%m-%d %H:%M:%S') AS data_execucao,
       coalesce(year(data_criacao), 2023)::INT AS ano, coalesce(month(data_criacao), 1)::INT AS mes
FROM ({{dated_rows}})
