WITH entries AS (
    SELECT DISTINCT type, subnet, sensor,
           try_cast(regexp_extract(replace(sensor, 'SEN_', ''), '^ *([0-9]+) *$', 1) AS BIGINT) AS point_id
    FROM sensor_registry
), heard AS (
    SELECT point_id, max(measure_datetime) AS last_reading
    FROM point_readings
    WHERE measure_datetime <= '2024-03-05 12:00:30'
    GROUP BY ALL
)
SELECT type, subnet, sensor, point_id, last_reading,
       CASE
           WHEN point_id IS NULL THEN 'bad_label'
           WHEN type IS NULL OR type NOT IN ('AGUA', 'ESGOTO') THEN 'bad_type'
           WHEN point_id NOT IN (SELECT id FROM pointconfig) THEN 'unknown_point'
           WHEN point_id NOT IN (SELECT point_id FROM installed) THEN 'no_equipment'
           WHEN last_reading IS NULL OR last_reading < '2024-03-05 10:00:30' THEN 'silent'
           ELSE 'active'
       END AS status
FROM entries
LEFT JOIN heard USING (point_id)
