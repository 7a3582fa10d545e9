SELECT classificacao, centro, periodo, sum(valor_venda) AS receita, coalesce(sum(desconto_rs), 0) AS descontos,
       coalesce(sum(valor_total), 0) AS valor_tabela, sum(hora)::DOUBLE AS total_horas,
       receita::DOUBLE / nullif(total_horas, 0) AS receita_por_hora
FROM ({{reported_rows}})
GROUP BY classificacao, centro, periodo
