SELECT DISTINCT point_id, measure_datetime, calculated_measure
FROM point_readings
WHERE accepted
