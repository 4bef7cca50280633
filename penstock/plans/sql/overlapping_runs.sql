WITH candidates AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, measure_datetime) + to_minutes(30 * unnest(range(5))) AS run_at
    FROM exported_readings
)
SELECT run_at, network, name, timestamp, avg(clamped) AS value
FROM candidates
WHERE measure_datetime BETWEEN run_at - INTERVAL 2 HOUR AND run_at
GROUP BY ALL
