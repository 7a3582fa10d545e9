SELECT centro, documento, data_criacao::TIMESTAMP AS data_criacao, id_animal, cod_produto, valor_venda, linhas
FROM (SELECT *, count(*) AS linhas FROM ({{qualifying_lines}}) GROUP BY ALL)
