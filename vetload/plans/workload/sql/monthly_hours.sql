SELECT centro, ano, mes, total_horas, periodo FROM ({{monthly_workload}})
