SELECT point_id, isodow(day)::INT AS weekday, hour(measure_datetime)::INT AS hour_of_day,
       count(*) AS readings, count(DISTINCT day) AS days,
       quantile_cont(clamped, 0.1) AS p10, quantile_cont(clamped, 0.5) AS p50, quantile_cont(clamped, 0.9) AS p90
FROM usable_readings
GROUP BY ALL
