WITH marked AS (
    SELECT *,
           measure_datetime >= (SELECT min(started_at) FROM export_runs)
           AND measure_datetime <= (SELECT max(started_at) FROM export_runs)
           AND NOT EXISTS (SELECT 1 FROM run_ranges
                           WHERE measure_datetime BETWEEN covers_from AND started_at
                             AND received_at <= started_at) AS missed
    FROM exported_readings
)
SELECT network, name, timestamp, avg(clamped) AS value, count(*) FILTER (missed) AS missed_readings
FROM marked
GROUP BY ALL
HAVING missed_readings > 0
