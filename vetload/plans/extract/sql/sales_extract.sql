SELECT DISTINCT * FROM ({{qualifying_lines}})
