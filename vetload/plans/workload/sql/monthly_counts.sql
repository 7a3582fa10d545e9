SELECT centro, ano, mes, contagem, periodo FROM ({{monthly_workload}})
