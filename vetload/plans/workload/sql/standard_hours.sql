-- The rows of "classed", which have trimmed labels and a class, with their hours.
SELECT *,
       (CASE classificacao
            WHEN 'Cardiologia' THEN 0.75
            WHEN 'Clinica' THEN if(s = 'Cardiologia', 1.50, if(f IN ('Consulta', 'Consultas'), 1.00, 0.50))
            WHEN 'Imagem' THEN if(c = 'RB', 0.50, 0.67)
            WHEN 'Bloco Cirurgico' THEN 3.00
            ELSE 0
        END)::DECIMAL(4, 2) AS hora
FROM classed
