SELECT c.sigla AS centro,
       if(l.numero_animal IS NULL, 'nulo', if(l.numero_animal IN (FROM animals), 'conhecido', 'desconhecido'))
           AS no_cabecalho,
       if(l.animal_da_linha IS NULL, 'nulo', if(l.animal_da_linha IN (FROM animals), 'conhecido', 'desconhecido'))
           AS na_linha,
       count(*) AS linhas, count(*) FILTER (l.numero_animal <> l.animal_da_linha) AS divergentes
FROM ({{invoiced_lines}}) l
LEFT JOIN companies c ON c.id = l.id_empresa
GROUP BY 1, 2, 3
