SELECT numero_animal, data_entrada, data_saida, zona FROM ({{hospital_stays}}) WHERE data_saida > data_entrada
