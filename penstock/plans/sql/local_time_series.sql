SELECT point_id, local_time::DATE AS local_day, count(*) AS readings,
       min(local_time) AS first_local_time, max(local_time) AS last_local_time, avg(clamped) AS value
FROM (SELECT *, timezone('America/Sao_Paulo', timezone('UTC', measure_datetime)) AS local_time FROM point_readings)
GROUP BY ALL
