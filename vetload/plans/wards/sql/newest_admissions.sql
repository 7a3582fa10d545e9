SELECT *, row_number() OVER (
           ORDER BY data_entrada DESC NULLS LAST, numero_animal DESC NULLS LAST, data_saida DESC NULLS LAST,
                    unidade DESC NULLS LAST, zona DESC NULLS LAST
       )::INT AS posicao
FROM ({{hospital_stays}})
QUALIFY posicao <= 5
