SELECT id AS point_id, 'SEN_' || id AS name
FROM pointconfig
