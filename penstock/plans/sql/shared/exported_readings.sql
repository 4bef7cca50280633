SELECT *
FROM point_readings
JOIN exported USING (point_id)
