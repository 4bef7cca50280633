SELECT point_id, day::TIMESTAMP AS day, count(clamped) AS n, coalesce(sum(clamped), 0) AS total
FROM point_readings
JOIN installed USING (point_id)
GROUP BY ALL
