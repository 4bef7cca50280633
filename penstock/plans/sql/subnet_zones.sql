WITH RECURSIVE reach AS (
    SELECT network, subnet, neighbour AS reached FROM subnet_borders
    UNION
    SELECT r.network, r.subnet, b.neighbour
    FROM reach r
    JOIN subnet_borders b ON b.network = r.network AND b.subnet = r.reached
)
SELECT r.network, r.subnet, min(reached) AS zone,
       count(DISTINCT reached) AS zone_subnets, count(DISTINCT point_id) AS zone_sensors
FROM reach r
JOIN listings l ON l.network = r.network AND l.subnet = r.reached
GROUP BY ALL
