SELECT *
FROM measurements
WHERE measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30'
