SELECT id AS point_id, name AS point_name, row_number() OVER (ORDER BY name NULLS LAST, id) AS position
FROM pointconfig
