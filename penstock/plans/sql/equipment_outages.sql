WITH times AS (
    SELECT DISTINCT equipment_id, measure_datetime AS silent_from
    FROM point_readings
    JOIN installed USING (point_id)
    WHERE measure_datetime BETWEEN '2022-01-01' AND '2024-03-05 12:00:30'
), gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY equipment_id ORDER BY silent_from) AS silent_until FROM times
)
SELECT *, date_diff('microsecond', silent_from, coalesce(silent_until, '2024-03-05 12:00:30')) / 1e6 AS silent_seconds
FROM gaps
WHERE silent_seconds > 7200
