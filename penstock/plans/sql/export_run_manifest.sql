WITH sizes AS (
    SELECT run_id, network, count(DISTINCT (point_id, timestamp)) AS n
    FROM exported_readings
    JOIN run_ranges ON measure_datetime BETWEEN covers_from AND started_at AND received_at <= started_at
    GROUP BY ALL
)
SELECT run_id, network, coalesce(n, 0) AS row_count,
       CASE WHEN NOT succeeded THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'written' END AS status,
       CASE WHEN n > 0 THEN network || strftime(started_at, '-TELEMETRY_%Y%m%d%H%M%S.zip') END AS archive
FROM (SELECT *, unnest(['AGUA', 'ESGOTO']) AS network FROM export_runs)
LEFT JOIN sizes USING (run_id, network)
