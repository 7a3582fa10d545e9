SELECT arquivo, row_number() OVER (ORDER BY max(gravado_em) DESC, arquivo DESC)::INT AS posicao,
       max(gravado_em) AS gravado_em, count(*) AS linhas, count(DISTINCT documento) AS documentos,
       min(dia_documento) AS primeiro_dia, max(dia_documento) AS ultimo_dia
FROM ({{dated_archive}})
GROUP BY arquivo
