WITH arrivals AS (
    SELECT *, received_at > lag(received_at) OVER w + INTERVAL 2 HOUR AS after_gap
    FROM point_readings
    JOIN installed USING (point_id)
    WINDOW w AS (PARTITION BY equipment_id ORDER BY received_at)
)
SELECT equipment_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS readings,
       count(*) FILTER (received_at > measure_datetime + INTERVAL 2 HOUR) AS late_readings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY equipment_id ORDER BY received_at) AS gaps FROM arrivals)
GROUP BY equipment_id, gaps
