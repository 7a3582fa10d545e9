SELECT lag(arquivo) OVER (ORDER BY arquivo) AS earlier, arquivo AS later
FROM (SELECT DISTINCT arquivo FROM saved_extracts)
QUALIFY earlier IS NOT NULL
