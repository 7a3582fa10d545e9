SELECT numero,
       nullif(trim(regexp_replace(lower(strip_accents(bairro_morada)), '[\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'),
           ' '), '')
           AS bairro
FROM pet_owners
