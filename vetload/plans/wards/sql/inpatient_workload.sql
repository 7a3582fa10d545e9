WITH wards AS ({{hospital_stays}}),
services AS (SELECT *, coalesce(data_execucao::TIMESTAMP, data_criacao) AS momento FROM ({{reported_rows}}))
SELECT classificacao, centro, periodo,
       coalesce((SELECT max(tipo_zona) FROM wards
                 WHERE numero_animal = id_animal AND data_entrada <= momento
                     AND coalesce(data_saida, 'infinity') > momento),
                'Externo') AS contexto,
       count(*) AS contagem, sum(hora)::DOUBLE AS total_horas
FROM services
GROUP BY 1, 2, 3, 4
