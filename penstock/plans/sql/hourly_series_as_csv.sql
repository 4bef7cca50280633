SELECT network, name, hour_start AS timestamp, avg(clamped) AS value
FROM exported_readings
GROUP BY network, name, hour_start
