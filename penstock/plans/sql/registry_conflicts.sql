SELECT point_id, count(*) AS listings, count(DISTINCT network)::INT AS network_count,
       count(DISTINCT subnet)::INT AS subnet_count,
       coalesce(string_agg(DISTINCT subnet, ',' ORDER BY subnet), '') AS subnets,
       CASE
           WHEN network_count = 2 THEN 'both_networks'
           WHEN subnet_count >= 2 THEN 'several_subnets'
           ELSE 'repeated'
       END AS conflict
FROM listings
GROUP BY point_id
HAVING count(*) >= 2
