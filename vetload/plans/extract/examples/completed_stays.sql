-- Completed stays with the name of their zone: an example in standard SQL, for Spark or for the database.
SELECT stay.numero_animal,
       stay.data_entrada,
       stay.data_saida,
       ward.descricao AS zona
FROM stays AS stay
LEFT JOIN care_zones AS ward ON ward.id = stay.id_zona
WHERE stay.data_saida > stay.data_entrada;
