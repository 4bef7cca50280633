WITH means AS (
    SELECT subnet, point_id, date_trunc('month', day)::DATE AS month, hour_start, avg(clamped) AS flow
    FROM usable_readings
    JOIN (SELECT DISTINCT subnet, point_id FROM listings WHERE network = 'AGUA') USING (point_id)
    WHERE kind = 'flow' AND subnet IS NOT NULL
    GROUP BY ALL
), supplied AS (
    SELECT subnet, month, sum(flow * day(last_day(month)) * 86400 / 1000) AS supplied_m3
    FROM (SELECT subnet, point_id, month, avg(flow) AS flow FROM means GROUP BY ALL)
    GROUP BY ALL
), metered AS (
    SELECT split_part(tag, '/', 1) AS subnet, month, sum(used_m3) AS metered_m3 FROM monthly_use GROUP BY ALL
)
SELECT *, metered_m3 / nullif(supplied_m3, 0) AS metered_share
FROM supplied
LEFT JOIN metered USING (subnet, month)
