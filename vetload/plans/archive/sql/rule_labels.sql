SELECT linha, s AS secao, f AS familia, c AS centro FROM ({{classified_archive}})
