SELECT point_id, kind, equipmentinstallation_id AS equipment_id, measure_datetime, day, clamped AS value
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY point_id, measure_datetime ORDER BY received_at DESC, clamped DESC) = 1
