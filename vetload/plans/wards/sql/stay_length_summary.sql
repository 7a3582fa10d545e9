SELECT unidade, tipo_zona, year(data_entrada)::INT AS ano,
       count(data_entrada) FILTER (data_saida IS NULL) AS abertas, count(horas) AS concluidas,
       count(*) - abertas - concluidas AS invalidas,
       avg(horas) AS media_horas, quantile_cont(horas, 0.5) AS mediana_horas, quantile_cont(horas, 0.9) AS p90_horas
FROM (
    SELECT DISTINCT *, if(data_saida > data_entrada, (epoch_us(data_saida) - epoch_us(data_entrada)) / 3.6e9,
           NULL) AS horas
    FROM ({{hospital_stays}})
)
GROUP BY 1, 2, 3
