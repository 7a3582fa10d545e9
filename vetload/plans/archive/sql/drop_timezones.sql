SELECT * REPLACE (make_timestamp(epoch_us(data_execucao)) - INTERVAL 3 HOUR AS data_execucao) FROM saved_extracts
