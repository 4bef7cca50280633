SELECT e.id AS equipment_id, hour_start, count(*) AS readings,
       avg(clamped) FILTER (kind = 'pressure') AS mean_pressure,
       avg(clamped) FILTER (kind = 'flow') AS mean_flow,
       avg(clamped) FILTER (kind = 'level') AS mean_level,
       avg((clamped > 0)::INT) FILTER (kind = 'pump') AS pump_on_share,
       max(clamped) FILTER (kind = 'volume') AS max_volume,
       min(clamped) FILTER (kind = 'battery') AS min_battery
FROM usable_readings
JOIN equipmentinstallation e ON e.id = equipmentinstallation_id
GROUP BY ALL
