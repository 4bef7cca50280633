SELECT sensor, try_cast(regexp_extract(replace(sensor, 'SEN_', ''), '^ *([0-9]+) *$', 1) AS BIGINT) AS point_id
FROM sensor_registry
