WITH metered AS (
    SELECT equipmentinstallation_id AS equipment_id, day, sum(volume_m3) AS flow_m3
    FROM flow_days
    JOIN pointconfig ON id = point_id
    GROUP BY ALL
    HAVING min(round(covered_seconds, 6)) = 86400
), counted AS (
    SELECT equipmentinstallation_id AS equipment_id, day, sum(volume_m3) AS counter_m3
    FROM counter_days
    JOIN pointconfig ON id = point_id
    GROUP BY ALL
    HAVING max(restarts) = 0
)
SELECT *, flow_m3 / nullif(counter_m3, 0) AS ratio
FROM metered
JOIN counted USING (equipment_id, day)
