SELECT classificacao, centro, count(*) AS dias, avg(horas::DOUBLE) AS media,
       quantile_cont(horas::DOUBLE, 0.5) AS mediana, quantile_cont(horas::DOUBLE, 0.95) AS p95,
       max(horas)::DOUBLE AS pico, first(dia ORDER BY horas DESC, dia) AS dia_pico
FROM (SELECT classificacao, centro, data_criacao::DATE AS dia, sum(hora) AS horas FROM ({{reported_rows}}) GROUP BY ALL)
GROUP BY ALL
