SELECT q.request_id, q.bucket_minutes, i.*, r.measure_datetime, r.clamped
FROM extract_requests q
JOIN installed i
  ON coalesce(q.point_id, i.point_id) = i.point_id AND coalesce(q.equipment_id, i.equipment_id) = i.equipment_id
JOIN point_readings r ON r.point_id = i.point_id AND r.measure_datetime BETWEEN q.start_at AND q.end_at
WHERE q.point_id IS NOT NULL OR q.equipment_id IS NOT NULL
