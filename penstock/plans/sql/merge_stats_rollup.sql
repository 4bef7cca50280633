SELECT grain, point_id, date_trunc(grain, measure_datetime)::TIMESTAMP AS period_start,
       count(clamped) AS n, coalesce(sum(clamped), 0) AS total, avg(clamped) AS value
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM point_readings)
GROUP BY ALL
