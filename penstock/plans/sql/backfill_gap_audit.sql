WITH marked AS (
    SELECT point_id, measure_datetime,
           measure_datetime BETWEEN '2024-01-01' AND '2024-03-05 12:00:30' AS wanted,
           measure_datetime BETWEEN '2024-01-01' AND '2024-01-30'
           OR measure_datetime BETWEEN '2024-01-31' AND '2024-02-29'
           OR measure_datetime BETWEEN '2024-03-01' AND '2024-03-30' AS was_read
    FROM point_readings
)
SELECT point_id, count(*) FILTER (wanted) AS requested, count(*) FILTER (NOT was_read) AS skipped,
       count(*) FILTER (NOT wanted) AS overshoot,
       min(measure_datetime) FILTER (NOT was_read) AS first_skipped,
       max(measure_datetime) FILTER (NOT was_read) AS last_skipped
FROM marked
WHERE wanted OR was_read
GROUP BY ALL
