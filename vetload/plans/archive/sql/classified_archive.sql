WITH fact AS (SELECT * FROM saved_extracts)
SELECT * FROM ({{classified_fact}})
