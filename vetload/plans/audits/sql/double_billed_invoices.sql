WITH baskets AS (
    SELECT id, numero_cliente, id_empresa, data_criacao, count(*) AS linhas, coalesce(sum(valor_venda), 0) AS valor,
           list_sort(list((numero_produto, quantidade, valor_venda)::VARCHAR)) AS basket
    FROM ({{invoiced_lines}})
    WHERE numero_cliente IS NOT NULL AND id_empresa IS NOT NULL AND data_criacao IS NOT NULL
    GROUP BY id, numero_cliente, id_empresa, data_criacao
)
SELECT id, lag(id) OVER alike AS id_anterior, numero_cliente, linhas, valor
FROM baskets
WINDOW alike AS (PARTITION BY numero_cliente, id_empresa, basket ORDER BY data_criacao, id)
QUALIFY epoch_us(data_criacao) - lag(epoch_us(data_criacao)) OVER alike <= 600000000
