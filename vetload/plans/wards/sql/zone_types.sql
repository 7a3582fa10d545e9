SELECT unidade, zona, tipo_zona, count(*) AS estadias FROM ({{hospital_stays}}) GROUP BY ALL
