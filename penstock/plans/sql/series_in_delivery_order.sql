SELECT *, row_number() OVER (ORDER BY network, timestamp, name) AS position
FROM full_series
