SELECT network, name, timestamp, avg(clamped) AS value
FROM exported_readings
GROUP BY ALL
