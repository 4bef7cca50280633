WITH means AS (
    SELECT point_id, timestamp, avg(clamped) AS value FROM usable_readings GROUP BY ALL
), gaps AS (
    SELECT *, lead(value) OVER w AS next_value, date_diff('minute', timestamp, lead(timestamp) OVER w) AS gap
    FROM means
    WINDOW w AS (PARTITION BY point_id ORDER BY timestamp)
)
SELECT point_id, timestamp, value, false AS filled FROM means
UNION ALL
SELECT point_id, timestamp + to_minutes(passed), value + (next_value - value) * passed / gap, true
FROM (SELECT *, unnest(range(2, gap, 2)) AS passed FROM gaps WHERE gap <= 20)
