SELECT p.point_id, p.measure_datetime, p.equipment_id, p.value AS pressure,
       f.point_id AS flow_point_id, f.measure_datetime AS flow_time, f.value AS flow
FROM sequences p
LEFT JOIN (SELECT * FROM sequences WHERE kind = 'flow') f
  ON f.equipment_id = p.equipment_id
 AND f.measure_datetime BETWEEN p.measure_datetime - INTERVAL 1 HOUR AND p.measure_datetime
WHERE p.kind = 'pressure' AND p.equipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.point_id, p.measure_datetime ORDER BY f.measure_datetime DESC, f.point_id) = 1
