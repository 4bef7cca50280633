WITH marked AS (
    SELECT *, count(DISTINCT calculated_measure) OVER (PARTITION BY point_id, measure_datetime) AS versions
    FROM point_readings
)
SELECT point_id, day, count(*) AS readings,
       count(*) FILTER (calculated_measure IS NULL) AS null_values,
       count(*) FILTER (calculated_measure < 0) AS negative_values,
       count(*) - count(DISTINCT measure_datetime) AS repeated,
       count(DISTINCT measure_datetime) FILTER (versions > 1) AS conflicting_instants,
       count(*) FILTER (received_at > measure_datetime + INTERVAL 2 HOUR) AS late,
       count(*) FILTER (received_at < measure_datetime) AS early
FROM marked
GROUP BY ALL
