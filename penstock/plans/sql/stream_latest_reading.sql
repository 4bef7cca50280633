SELECT point_id, measure_datetime, received_at, clamped AS value, count(*) OVER (PARTITION BY point_id) AS readings
FROM usable_readings
WHERE measure_datetime <= received_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY measure_datetime DESC, received_at DESC, clamped DESC) = 1
