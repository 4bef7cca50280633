SELECT equipment_id, equipment_name, point_id, point_name,
       min(measure_datetime) AS first_reading, max(measure_datetime) AS last_reading
FROM point_readings
JOIN installed USING (point_id)
GROUP BY ALL
