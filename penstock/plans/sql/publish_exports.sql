WITH feeds AS (
    SELECT feed, feed || '-TELEMETRY_20240305120030.zip' AS path,
           (SELECT count(DISTINCT (point_id, timestamp))
            FROM exported_readings
            WHERE network = feed AND measure_datetime BETWEEN '2024-03-05 10:00:30' AND '2024-03-05 12:00:30') AS n
    FROM (VALUES ('AGUA'), ('ESGOTO')) networks (feed)
    UNION ALL
    SELECT 'consumption', 'consumption/CONSUMPTION_2024_02_01.zip', count(*)
    FROM consumption
    WHERE ref_date = '2024-02-01'
)
SELECT feed, CASE WHEN n > 0 THEN path END AS path, n AS row_count, if(n > 0, 'delivered', 'empty') AS status
FROM feeds
