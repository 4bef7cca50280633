WITH means AS (
    SELECT subnet, point_id, day, avg(clamped) AS flow
    FROM usable_readings
    JOIN (SELECT DISTINCT subnet, point_id FROM listings WHERE network = 'AGUA') USING (point_id)
    WHERE kind = 'flow' AND subnet IS NOT NULL AND hour(measure_datetime) IN (2, 3)
    GROUP BY ALL
)
SELECT *, median(night_flow) OVER w AS baseline, night_flow / nullif(baseline, 0) AS ratio
FROM (SELECT subnet, day, count(*) AS meters, sum(flow) AS night_flow FROM means GROUP BY ALL)
WINDOW w AS (PARTITION BY subnet ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
