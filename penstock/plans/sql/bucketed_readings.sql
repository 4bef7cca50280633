SELECT *, time_bucket(INTERVAL 2 MINUTE, measure_datetime) AS timestamp
FROM measurements
