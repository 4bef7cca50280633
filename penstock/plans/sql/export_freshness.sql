WITH ages AS (
    SELECT network, point_id, timestamp, date_diff('microsecond', timestamp, min(started_at)) / 1e6 AS age
    FROM exported_readings
    JOIN run_ranges ON measure_datetime BETWEEN covers_from AND started_at AND received_at <= started_at
    GROUP BY network, point_id, timestamp
)
SELECT network, timestamp::DATE AS day, count(*) AS buckets, avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM ages
GROUP BY ALL
