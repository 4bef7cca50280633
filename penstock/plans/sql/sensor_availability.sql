WITH calendar AS (
    SELECT network, point_id, unnest(generate_series(DATE '2024-01-01', DATE '2024-03-04', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT network, point_id FROM listings)
), daily AS (
    SELECT network, point_id, day, (count(DISTINCT hour_start) FILTER (clamped IS NOT NULL))::INT AS hours_with_data
    FROM calendar
    LEFT JOIN point_readings USING (point_id, day)
    GROUP BY ALL
)
SELECT *, avg(hours_with_data / 24) OVER (PARTITION BY network, point_id ORDER BY day ROWS 6 PRECEDING) AS availability_7d
FROM daily
