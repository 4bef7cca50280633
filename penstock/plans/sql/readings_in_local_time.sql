SELECT *, timezone('America/Sao_Paulo', timezone('UTC', measure_datetime)) AS local_time
FROM measurements
