SELECT bairro, centro, count(*) AS contagem, count(DISTINCT id_cliente) AS clientes, sum(hora)::DOUBLE AS total_horas,
       count(*) / sum(count(*)) OVER (PARTITION BY bairro) AS quota
FROM ({{prepare_sales}})
LEFT JOIN ({{owner_neighbourhoods}}) ON numero = id_cliente
WHERE centro IS NOT NULL
GROUP BY bairro, centro
