SELECT classificacao, centro, isodow(momento)::INT AS dia_semana, hour(momento)::INT AS hora_dia,
       count(*) AS contagem, sum(hora)::DOUBLE AS total_horas, count(*) - count(data_execucao) AS sem_execucao
FROM (SELECT *, coalesce(data_execucao::TIMESTAMP, data_criacao) AS momento FROM ({{prepare_sales}}))
WHERE centro IS NOT NULL AND momento IS NOT NULL
GROUP BY ALL
