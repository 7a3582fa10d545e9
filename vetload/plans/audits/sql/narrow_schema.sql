SELECT tabela, coluna,
       CASE WHEN min(valor) >= -128 AND max(valor) <= 127 THEN 'tinyint'
            WHEN min(valor) >= -32768 AND max(valor) <= 32767 THEN 'smallint'
            WHEN min(valor) >= -2147483648 AND max(valor) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS tipo,
       min(valor) AS minimo, max(valor) AS maximo, sum(valor)::DECIMAL(38, 0) AS soma, count(*) - count(valor) AS nulos
FROM ({{integer_cells}})
WHERE tabela IN ('invoice_headers', 'invoice_lines', 'stays')
GROUP BY tabela, coluna
