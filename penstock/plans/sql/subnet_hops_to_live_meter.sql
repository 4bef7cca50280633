WITH RECURSIVE subnets AS (
    SELECT DISTINCT network, subnet FROM subnet_borders
), walks AS (
    SELECT DISTINCT network, subnet, 0 AS hops, subnet AS nearest_subnet
    FROM listings
    JOIN point_readings USING (point_id)
    JOIN pointconfig p ON p.id = point_id
    WHERE kind = 'flow' AND calculated_measure IS NOT NULL
      AND measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30'
    UNION
    SELECT network, neighbour, hops + 1, nearest_subnet
    FROM walks
    JOIN subnet_borders USING (network, subnet)
    WHERE hops < (SELECT count(*) FROM subnets)
)
SELECT network, subnet, hops, nearest_subnet
FROM subnets
LEFT JOIN walks USING (network, subnet)
QUALIFY row_number() OVER (PARTITION BY network, subnet ORDER BY hops, nearest_subnet) = 1
