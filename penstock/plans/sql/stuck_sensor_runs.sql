WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY measure_datetime)
              - row_number() OVER (PARTITION BY point_id, value ORDER BY measure_datetime) AS run
    FROM sequences
    WHERE kind IN ('pressure', 'flow', 'level')
)
SELECT point_id, min(measure_datetime) AS started_at, max(measure_datetime) AS ended_at, count(*) AS readings, value
FROM numbered
GROUP BY point_id, value, run
HAVING readings >= 10 AND ended_at >= started_at + INTERVAL 1 HOUR
