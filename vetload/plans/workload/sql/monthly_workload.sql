SELECT centro, ano, mes, periodo, count(*) AS contagem, sum(hora)::DOUBLE AS total_horas
FROM ({{reported_rows}})
GROUP BY ALL
ORDER BY ano, mes, centro
