-- The rows of "fact" with trimmed labels, class and hours.
WITH classed AS (
    SELECT *,
           CASE WHEN s = 'Cardiologia' AND f NOT IN ('Retorno', 'Consulta', 'Consultas') THEN 'Cardiologia'
                WHEN s = 'Imagem' THEN 'Imagem'
                WHEN f = 'Cirurgia' THEN 'Bloco Cirurgico'
                WHEN f IN ('Retorno', 'Consulta', 'Consultas') THEN 'Clinica'
                ELSE 'Outros'
           END AS classificacao
    FROM ({{trimmed_labels}})
)
{{standard_hours}}
