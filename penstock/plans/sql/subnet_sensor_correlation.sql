WITH means AS (
    SELECT subnet, point_id, hour_start, avg(clamped) AS value
    FROM usable_readings
    JOIN (SELECT DISTINCT subnet, point_id FROM listings) USING (point_id)
    GROUP BY ALL
)
SELECT a.subnet, a.point_id AS point_a, b.point_id AS point_b, count(*) AS shared_hours,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM means a
JOIN means b ON b.subnet = a.subnet AND b.hour_start = a.hour_start AND b.point_id > a.point_id
GROUP BY a.subnet, a.point_id, b.point_id
HAVING shared_hours >= 24
