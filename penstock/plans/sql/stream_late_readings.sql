SELECT point_id, timestamp, count(*) AS readings, avg(clamped) AS value, max(received_at) AS last_received_at
FROM point_readings
WHERE accepted
GROUP BY ALL
