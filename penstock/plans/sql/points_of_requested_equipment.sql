SELECT id, name, equipmentinstallation_id, kind
FROM pointconfig
WHERE equipmentinstallation_id IN (SELECT equipment_id FROM extract_requests)
