WITH marked AS (
    SELECT point_id, day,
           (SELECT bool_or(received_at <= started_at) FROM run_ranges
            WHERE measure_datetime BETWEEN covers_from AND started_at) AS in_time
    FROM point_readings
)
SELECT point_id, day, count(*) AS readings, count(*) FILTER (in_time) AS seen,
       count(*) FILTER (NOT in_time) AS too_late, count(*) FILTER (in_time IS NULL) AS uncovered
FROM marked
GROUP BY ALL
