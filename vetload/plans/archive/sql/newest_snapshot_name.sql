SELECT arquivo FROM saved_extracts ORDER BY gravado_em DESC, arquivo DESC LIMIT 1
