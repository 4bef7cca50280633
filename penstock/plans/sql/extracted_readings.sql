SELECT point_id, point_name, equipment_id, equipment_name, measure_datetime, calculated_measure
FROM point_readings
JOIN installed USING (point_id)
