SELECT classificacao, centro,
       row_number() OVER (team ORDER BY sum(hora) DESC, count(*) DESC, cod_produto)::INT AS posicao,
       cod_produto, count(*) AS contagem, sum(hora)::DOUBLE AS total_horas,
       total_horas / nullif(sum(sum(hora)) OVER team, 0)::DOUBLE AS quota
FROM ({{prepare_sales}})
WHERE centro IS NOT NULL AND cod_produto IS NOT NULL
GROUP BY classificacao, centro, cod_produto
WINDOW team AS (PARTITION BY classificacao, centro)
QUALIFY posicao <= 10
