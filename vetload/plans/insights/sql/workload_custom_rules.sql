WITH fact AS (SELECT * FROM ({{sales_extract_variant}}) WHERE centro IS NOT NULL),
proposed AS (
    SELECT *, CASE WHEN s = 'Cardiologia'
           THEN {classe: 'Cardiologia', horas: if(f IN ('Consulta', 'Consultas'), 1.50, 0.75)}
                   WHEN s = 'Imagem' THEN {classe: 'Imagem', horas: if(c = 'RB', 0.50, 0.67)}
                   WHEN s = 'Anestesia' OR f = 'Cirurgia' THEN {classe: 'Bloco Cirurgico', horas: 3.00}
                   WHEN f IN ('Retorno', 'Consulta') THEN {classe: 'Clinica', horas: 1.00}
                   ELSE {classe: 'Outros', horas: 0.00} END AS nova
    FROM ({{classified_fact}})
)
SELECT centro, classificacao AS classe_atual, nova.classe AS classe_nova, count(*) AS contagem,
       sum(hora)::DOUBLE AS horas_atuais, sum(nova.horas)::DOUBLE AS horas_novas
FROM proposed
GROUP BY ALL
