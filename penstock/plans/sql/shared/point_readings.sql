SELECT pointconfig_id AS point_id, measure_datetime, calculated_measure, received_at,
       CASE WHEN calculated_measure < 0 THEN 0 ELSE calculated_measure END AS clamped,
       time_bucket(INTERVAL 2 MINUTE, measure_datetime) AS timestamp,
       date_trunc('hour', measure_datetime) AS hour_start,
       measure_datetime::DATE AS day,
       received_at BETWEEN measure_datetime AND measure_datetime + INTERVAL 2 HOUR AS accepted
FROM measurements
WHERE pointconfig_id IS NOT NULL
