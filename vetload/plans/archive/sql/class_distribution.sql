SELECT arquivo, classificacao, count(*) AS contagem, avg(hora)::DOUBLE AS media_horas,
       row_number() OVER (PARTITION BY arquivo ORDER BY count(*) DESC, classificacao)::INT AS posicao,
       row_number() OVER (PARTITION BY arquivo ORDER BY classificacao)::INT AS ordem_alfabetica
FROM ({{classified_archive}})
GROUP BY arquivo, classificacao
