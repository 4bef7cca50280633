WITH sent AS (
    SELECT point_id, timestamp, run_id, started_at, count(*) AS n, avg(clamped) AS value
    FROM point_readings
    JOIN run_ranges ON measure_datetime BETWEEN covers_from AND started_at AND received_at <= started_at
    WHERE clamped IS NOT NULL
    GROUP BY ALL
)
SELECT point_id, timestamp, run_id AS last_run_id, n AS last_count, value AS last_value,
       max(n) OVER (PARTITION BY point_id, timestamp) AS best_count
FROM sent
QUALIFY row_number() OVER (PARTITION BY point_id, timestamp ORDER BY started_at DESC, run_id DESC) = 1
    AND last_count < best_count
