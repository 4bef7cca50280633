SELECT r.*, p.kind, p.equipmentinstallation_id
FROM point_readings r
LEFT JOIN pointconfig p ON p.id = r.point_id
WHERE isfinite(calculated_measure)
