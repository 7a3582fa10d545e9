SELECT classificacao, secao, familia, centro, hora, count(*) AS contagem FROM ({{prepare_sales}}) GROUP BY ALL
