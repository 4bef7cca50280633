WITH pressures AS (
    SELECT point_id, measure_datetime, first(clamped ORDER BY received_at DESC, clamped DESC) AS value
    FROM usable_readings
    WHERE kind = 'pressure' AND accepted
    GROUP BY ALL
), stretches AS (
    SELECT *, min(measure_datetime) FILTER (value >= 15)
                  OVER (PARTITION BY point_id ORDER BY measure_datetime DESC) AS cleared_at
    FROM pressures
), opened AS (
    SELECT *, min(measure_datetime) FILTER (value < 10) OVER (PARTITION BY point_id, cleared_at) AS opened_at
    FROM stretches
    WHERE value < 15
)
SELECT point_id, opened_at, cleared_at, count(*) AS readings, min(value) AS lowest
FROM opened
WHERE measure_datetime >= opened_at
GROUP BY ALL
