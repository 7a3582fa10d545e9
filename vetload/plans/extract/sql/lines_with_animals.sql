SELECT id, numero_produto,
       numero_animal, coalesce(numero_animal IN (FROM animals), false) AS registrado,
       animal_da_linha, coalesce(animal_da_linha IN (FROM animals), false) AS registrado_na_linha
FROM ({{invoiced_lines}})
