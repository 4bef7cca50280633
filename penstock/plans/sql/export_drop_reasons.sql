SELECT measure_datetime::DATE AS day,
       CASE
           WHEN pointconfig_id IS NULL THEN 'no_point'
           WHEN pointconfig_id NOT IN (SELECT id FROM pointconfig) THEN 'unknown_point'
           WHEN pointconfig_id NOT IN (SELECT point_id FROM installed) THEN 'no_equipment'
           WHEN pointconfig_id NOT IN (SELECT point_id FROM listings) THEN 'unregistered'
           WHEN calculated_measure IS NULL THEN 'null_value'
           WHEN calculated_measure < 0 THEN 'clamped'
           ELSE 'exported'
       END AS reason,
       count(*) AS readings, count(DISTINCT pointconfig_id) AS points
FROM measurements
GROUP BY day, reason
