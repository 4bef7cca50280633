SELECT *, CASE WHEN calculated_measure < 0 THEN 0 ELSE calculated_measure END AS value
FROM measurements
