SELECT DISTINCT network, point_id
FROM listings
