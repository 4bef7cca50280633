SELECT p.id AS point_id, p.name AS point_name, p.kind, e.id AS equipment_id, e.name AS equipment_name
FROM pointconfig p
JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
