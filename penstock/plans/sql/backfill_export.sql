SELECT network, name, timestamp, avg(clamped) AS value,
       ((timestamp::DATE - DATE '2024-01-01') // 30)::INT AS chunk,
       network || '-TELEMETRY_' || strftime(DATE '2024-01-01' + 30 * chunk, '%Y%m%d000000') || '.zip' AS archive
FROM exported_readings
WHERE measure_datetime BETWEEN '2024-01-01' AND '2024-03-05 12:00:30'
GROUP BY network, name, timestamp
