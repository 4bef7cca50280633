WITH means AS (
    SELECT e.id AS equipment_id, hour_start,
           avg(clamped) FILTER (kind = 'pressure') AS pressure, avg(clamped) FILTER (kind = 'flow') AS flow
    FROM usable_readings
    JOIN equipmentinstallation e ON e.id = equipmentinstallation_id
    GROUP BY ALL
)
SELECT equipment_id, count(*) AS hours,
       CASE WHEN min(flow) < max(flow) THEN regr_slope(pressure, flow) END AS slope,
       CASE WHEN min(flow) < max(flow) THEN regr_intercept(pressure, flow) END AS intercept,
       CASE WHEN min(flow) < max(flow) AND min(pressure) < max(pressure) THEN corr(pressure, flow) ** 2 END AS r2
FROM means
WHERE pressure IS NOT NULL AND flow IS NOT NULL
GROUP BY equipment_id
HAVING count(*) >= 24
