SELECT CASE
           WHEN pointconfig_id IS NULL THEN 'no_point'
           WHEN measure_datetime < '2022-01-01' OR measure_datetime > received_at + INTERVAL 1 HOUR THEN 'bad_time'
           ELSE 'landed'
       END AS outcome,
       measure_datetime::DATE AS day, count(*) AS row_count, count(DISTINCT pointconfig_id) AS point_count,
       count(*) FILTER (calculated_measure IS NULL) AS null_values,
       min(measure_datetime) AS first_reading, max(measure_datetime) AS last_reading
FROM measurements
GROUP BY ALL
