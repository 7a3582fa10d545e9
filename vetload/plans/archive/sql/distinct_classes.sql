SELECT DISTINCT classificacao FROM ({{classified_archive}}) ORDER BY classificacao
