SELECT *, row_number() OVER (PARTITION BY arquivo ORDER BY linha)::INT AS posicao
FROM saved_extracts
QUALIFY posicao <= 3
