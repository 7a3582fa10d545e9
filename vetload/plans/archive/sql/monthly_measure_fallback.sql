SELECT centro, ano, mes, periodo, count(*) AS contagem, sum(valor)::DOUBLE AS total_horas, 'valor_venda' AS medida,
       row_number() OVER (ORDER BY ano, mes, centro)::INT AS ordem
FROM ({{restored_snapshot}})
JOIN ({{parse_timestamps}}) USING (linha)
JOIN ({{parse_currency}}) USING (linha)
WHERE centro IS NOT NULL AND periodo IS NOT NULL
GROUP BY centro, ano, mes, periodo
