SELECT point_id, timestamp, avg(clamped) AS value
FROM point_readings
JOIN installed USING (point_id)
GROUP BY ALL
