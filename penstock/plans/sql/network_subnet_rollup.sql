WITH memberships AS (
    SELECT 'subnet' AS level, network, subnet, point_id FROM listings WHERE subnet IS NOT NULL
    UNION
    SELECT 'network', network, NULL, point_id FROM listings
    UNION
    SELECT 'all', NULL, NULL, point_id FROM listings
)
SELECT day, level, network, subnet, count(DISTINCT point_id) AS sensors, count(*) AS readings,
       count(*) FILTER (calculated_measure IS NULL) AS null_values,
       count(*) FILTER (calculated_measure < 0) AS negative_values
FROM point_readings
JOIN memberships USING (point_id)
GROUP BY ALL
