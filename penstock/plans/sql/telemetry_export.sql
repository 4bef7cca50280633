SELECT network, name, timestamp, avg(clamped) AS value,
       network || '-TELEMETRY_20240305120030.zip' AS archive, 'TELEMETRY_20240305120030.csv' AS member
FROM exported_readings
WHERE measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30'
GROUP BY network, name, timestamp
