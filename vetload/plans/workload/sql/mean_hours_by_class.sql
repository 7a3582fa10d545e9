SELECT classificacao, count(*) AS contagem, avg(hora)::DOUBLE AS media_horas FROM ({{prepare_sales}}) GROUP BY ALL
