WITH texts AS (
    SELECT linha, coluna,
           CASE WHEN NOT regexp_matches(valor, '^ *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d') THEN valor
                WHEN regexp_matches(valor, '^ *0000') THEN valor
                WHEN contains(valor, ' -03') THEN split_part(valor, ' -03', 1)
                WHEN contains(valor, ' +00') THEN split_part(valor, ' +00', 1)
                ELSE split_part(valor, ' GMT', 1) END AS valor
    FROM saved_extracts UNPIVOT (valor FOR coluna IN (
        arquivo, centro, dt_documento, documento, data_criacao, cep_cliente, bairro_cliente,
        secao, familia, sub_familia, cod_produto, produto, valor_venda, ano_doc, mes_doc))
)
SELECT linha, t['arquivo'] AS arquivo, gravado_em, t['centro'] AS centro, t['dt_documento'] AS dt_documento,
       t['documento'] AS documento, t['data_criacao'] AS data_criacao, id_cliente, t['cep_cliente'] AS cep_cliente,
       t['bairro_cliente'] AS bairro_cliente, id_animal, t['secao'] AS secao, t['familia'] AS familia,
       t['sub_familia'] AS sub_familia, t['cod_produto'] AS cod_produto, t['produto'] AS produto, quantidade,
       preco_venda, t['valor_venda'] AS valor_venda, pvp1, desconto_rs, valor_total, data_execucao,
       t['ano_doc'] AS ano_doc, t['mes_doc'] AS mes_doc
FROM saved_extracts
JOIN (SELECT linha, map(list(coluna), list(valor)) AS t FROM texts GROUP BY linha) USING (linha)
