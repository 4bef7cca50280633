WITH sent AS (
    SELECT network, name, timestamp, run_id, started_at, avg(clamped) AS value
    FROM exported_readings
    JOIN run_ranges ON measure_datetime BETWEEN covers_from AND started_at AND received_at <= started_at
    GROUP BY ALL
)
SELECT network, name, timestamp, value, run_id, count(*) OVER (PARTITION BY network, name, timestamp) AS times_sent
FROM sent
QUALIFY row_number() OVER (PARTITION BY network, name, timestamp ORDER BY started_at DESC, run_id DESC) = 1
