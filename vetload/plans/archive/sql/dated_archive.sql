WITH saved AS (
    SELECT *, CASE WHEN regexp_full_match(dt_documento, '\d\d-\d\d-\d{4}') AND NOT ends_with(dt_documento, '0000')
                   THEN try_strptime(dt_documento, '%d-%m-%Y')::DATE END AS dia_documento
    FROM saved_extracts
)
{{dated_rows}}
