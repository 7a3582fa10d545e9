SELECT linha, if(marca IS NULL, data_criacao, split_part(data_criacao, ' ' || marca, 1)) AS texto, marca
FROM (
    SELECT *, CASE WHEN data_criacao LIKE '% -03%' THEN '-03'
                   WHEN data_criacao LIKE '% +00%' THEN '+00'
                   WHEN data_criacao LIKE '% GMT%' THEN 'GMT' END AS marca
    FROM saved_extracts
)
