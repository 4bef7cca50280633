SELECT type AS network, subnet, try_cast(trim(replace(sensor, 'SEN_', ''), ' ') AS BIGINT) AS point_id
FROM sensor_registry
WHERE type IN ('AGUA', 'ESGOTO')
  AND regexp_full_match(replace(sensor, 'SEN_', ''), ' *[0-9]+ *')
  AND point_id IS NOT NULL
