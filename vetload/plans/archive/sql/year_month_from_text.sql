SELECT linha,
       CASE WHEN length(data_criacao) >= 4 AND regexp_full_match(data_criacao[1:4], ' *[+-]?\d+ *')
            THEN data_criacao[1:4]::INT ELSE 2023 END AS ano,
       CASE WHEN length(data_criacao) >= 7 AND data_criacao[5] = '-'
           AND regexp_full_match(data_criacao[6:7], ' *[+-]?\d+ *')
            THEN data_criacao[6:7]::INT ELSE 1 END AS mes
FROM saved_extracts
