SELECT * FROM saved_extracts WHERE arquivo = ({{newest_snapshot_name}})
