WITH retirements AS (
    SELECT DISTINCT try_cast(regexp_extract(replace(sensor, 'SEN_', ''), '^ *([0-9]+) *$', 1) AS BIGINT) AS id
    FROM sensor_removed
    WHERE type IN ('AGUA', 'ESGOTO')
)
SELECT point_id, p.name AS point_name, p.id IS NOT NULL AS known, x.id IS NOT NULL AS retired,
       count(*) AS readings, max(received_at) AS last_received_at
FROM point_readings
LEFT JOIN pointconfig p ON p.id = point_id
LEFT JOIN retirements x ON x.id = point_id
WHERE point_id NOT IN (SELECT point_id FROM listings)
GROUP BY ALL
