SELECT point_id, measure_datetime, calculated_measure, received_at
FROM point_readings
WHERE point_id IN (SELECT point_id FROM listings)
