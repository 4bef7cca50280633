SELECT DISTINCT network, point_id
FROM listings
WHERE point_id IN (SELECT id FROM pointconfig)
  AND point_id NOT IN (SELECT point_id FROM point_readings
                       WHERE measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30')
