WITH choices AS (
    SELECT *, unnest([1, 2, 4, 8, 24, 72]) AS lookback_hours FROM measurements
), counted AS (
    SELECT *, len(list_filter(
               generate_series(time_bucket(INTERVAL 30 MINUTE, measure_datetime),
                               measure_datetime + to_hours(lookback_hours), INTERVAL 30 MINUTE),
               lambda run: run >= measure_datetime AND run >= received_at
           )) AS sendings
    FROM choices
)
SELECT lookback_hours, received_at::DATE AS day, count(*) AS readings, count(*) FILTER (sendings > 0) AS sent,
       sum(sendings)::BIGINT AS transmissions, sent / readings AS sent_share
FROM counted
GROUP BY lookback_hours, day
