SELECT network, name, timestamp, avg(clamped) AS value
FROM exported_readings
WHERE accepted
GROUP BY ALL
