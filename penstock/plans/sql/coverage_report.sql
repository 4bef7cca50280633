SELECT equipment_id, equipment_name, point_id, point_name,
       min(measure_datetime) AS first_reading, max(measure_datetime) AS last_reading,
       row_number() OVER (ORDER BY point_name NULLS LAST, point_id) AS position
FROM point_readings
JOIN installed USING (point_id)
WHERE measure_datetime BETWEEN '2022-01-01' AND '2024-03-05 12:00:30'
GROUP BY equipment_id, equipment_name, point_id, point_name
