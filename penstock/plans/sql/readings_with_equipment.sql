SELECT point_id, measure_datetime, calculated_measure, received_at, equipment_id, equipment_name
FROM point_readings
JOIN installed USING (point_id)
