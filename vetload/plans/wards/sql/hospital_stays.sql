SELECT s.numero_animal, s.data_entrada, s.data_saida, c.sigla AS unidade, z.descricao AS zona,
       if(contains(lower(zona), 'intensiva') AND unidade IN ('BL', 'BT', 'CB', 'MA'), 'UTI', 'Inter') AS tipo_zona
FROM stays s
LEFT JOIN companies c ON c.id = s.id_centro
LEFT JOIN care_zones z ON z.id = s.id_zona
ORDER BY s.data_entrada DESC NULLS LAST
