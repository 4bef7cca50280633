SELECT DISTINCT a.network, a.subnet, b.subnet AS neighbour
FROM listings a
JOIN listings b USING (network, point_id)
WHERE a.subnet IS NOT NULL AND b.subnet IS NOT NULL
