SELECT point_id, timestamp, equipment_id, equipment_name,
       count(clamped) AS n, coalesce(sum(clamped), 0) AS total, avg(clamped) AS value
FROM point_readings
JOIN installed USING (point_id)
GROUP BY ALL
