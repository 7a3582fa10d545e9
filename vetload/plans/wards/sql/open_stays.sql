SELECT * EXCLUDE (data_saida) FROM ({{hospital_stays}}) WHERE data_saida IS NULL ORDER BY data_entrada DESC NULLS LAST
