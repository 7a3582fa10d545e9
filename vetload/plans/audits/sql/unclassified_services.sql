WITH fact AS (SELECT * FROM ({{prepare_sales}}) WHERE classificacao = 'Outros')
SELECT secao, familia, count(*) AS linhas, count(DISTINCT cod_produto) AS produtos, sum(valor_venda) AS valor_venda,
       CASE WHEN lower(s) = 'cardiologia' AND lower(f) NOT IN ('retorno', 'consulta', 'consultas') THEN 'Cardiologia'
            WHEN lower(s) = 'imagem' THEN 'Imagem'
            WHEN lower(f) = 'cirurgia' THEN 'Bloco Cirurgico'
            WHEN lower(f) IN ('retorno', 'consulta', 'consultas') THEN 'Clinica'
            ELSE 'Outros' END AS classe_sem_caixa
FROM ({{trimmed_labels}})
GROUP BY secao, familia, s, f
