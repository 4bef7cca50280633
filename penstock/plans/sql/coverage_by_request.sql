SELECT request_id, point_id, point_name, equipment_id, equipment_name,
       min(measure_datetime) AS first_reading, max(measure_datetime) AS last_reading, count(*) AS readings
FROM requested_readings
GROUP BY ALL
