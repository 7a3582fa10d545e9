-- The rows of "saved" with the text data_criacao read as a wall-clock time.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(
             trim(data_criacao, ' '),
             '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( ?(Z|GMT|[+-]\d\d(:\d\d)?))?)?'
         ) AND NOT starts_with(trim(data_criacao, ' '), '0000')
         THEN try_cast(regexp_extract(data_criacao, '\d{4}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)
    END AS data_criacao)
FROM saved
