WITH numbered AS (
    SELECT *, count(*) FILTER (value <= 0) OVER w AS offs_so_far, lead(measure_datetime) OVER w AS next_at
    FROM sequences
    WHERE kind = 'pump'
    WINDOW w AS (PARTITION BY point_id ORDER BY measure_datetime)
)
SELECT point_id, min(measure_datetime) AS started_at, last(next_at ORDER BY measure_datetime) AS stopped_at,
       count(*) AS readings, date_diff('microsecond', started_at, stopped_at) / 1e6 AS run_seconds
FROM numbered
WHERE value > 0
GROUP BY point_id, offs_so_far
