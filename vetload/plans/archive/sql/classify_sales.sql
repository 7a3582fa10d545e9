SELECT linha, centro, secao, familia, classificacao, hora FROM ({{classified_archive}})
