SELECT point_id, measure_datetime, calculated_measure, received_at, p.name AS point_name
FROM point_readings
JOIN pointconfig p ON p.id = point_id
