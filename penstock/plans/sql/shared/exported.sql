SELECT DISTINCT network, point_id, 'SEN_' || point_id AS name
FROM listings
JOIN installed USING (point_id)
