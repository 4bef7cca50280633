SELECT network || '-TELEMETRY_20240305120030.zip' AS archive, 'TELEMETRY_20240305120030.csv' AS member,
       count(DISTINCT (point_id, timestamp)) AS row_count
FROM exported_readings
WHERE measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30'
GROUP BY network
UNION ALL
SELECT 'CONSUMPTION_2024_02_01.zip', 'CONSUMPTION_2024_02_01.csv', count(*)
FROM consumption
WHERE ref_date = '2024-02-01'
GROUP BY ref_date
