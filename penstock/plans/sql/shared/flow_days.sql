WITH holds AS (
    SELECT point_id, value, measure_datetime AS since, unnest([day, day + 1]) AS day,
           least(next_at, measure_datetime + INTERVAL 2 HOUR) AS until
    FROM (SELECT *, lead(measure_datetime) OVER (PARTITION BY point_id ORDER BY measure_datetime) AS next_at
          FROM sequences WHERE kind = 'flow')
    WHERE next_at IS NOT NULL
), parts AS (
    SELECT *, date_diff('microsecond', greatest(since, day::TIMESTAMP), least(until, (day + 1)::TIMESTAMP)) / 1e6 AS held
    FROM holds
)
SELECT point_id, day, sum(held) AS covered_seconds, sum(value * held) / 1000 AS volume_m3,
       sum(value * held) / sum(held) AS mean_flow
FROM parts
WHERE held > 0
GROUP BY ALL
