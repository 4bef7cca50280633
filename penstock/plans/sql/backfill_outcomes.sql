WITH span AS (
    SELECT min(measure_datetime)::DATE AS first_day, max(measure_datetime)::DATE - first_day AS days,
           if(days > 180, days // 180, 0) AS last_chunk
    FROM measurements
    HAVING count(*) > 0
), sizes AS (
    SELECT network, least((day - first_day) // 180, last_chunk) AS chunk, count(DISTINCT (point_id, timestamp)) AS n
    FROM exported_readings, span
    GROUP BY ALL
)
SELECT network, chunk::INT AS chunk, coalesce(n, 0) AS row_count, if(n IS NULL, 'empty', 'delivered') AS status
FROM (SELECT network, unnest(range(last_chunk + 1)) AS chunk FROM (VALUES ('AGUA'), ('ESGOTO')) networks (network), span)
LEFT JOIN sizes USING (network, chunk)
