SELECT * FROM ({{workload_report}}) ORDER BY classificacao, ano, mes, centro
