SELECT point_id, day, count(*) AS step_count, count(*) FILTER (step < 0) AS restarts,
       coalesce(sum(step) FILTER (step >= 0), 0) AS volume_m3, arg_max(value, measure_datetime) AS closing_value
FROM (
    SELECT *, value - lag(value) OVER (PARTITION BY point_id ORDER BY measure_datetime) AS step
    FROM (
        SELECT point_id, day, measure_datetime, first(clamped ORDER BY received_at DESC, clamped DESC) AS value
        FROM usable_readings
        WHERE kind = 'volume' AND calculated_measure >= 0
        GROUP BY ALL
    )
)
WHERE step IS NOT NULL
GROUP BY ALL
