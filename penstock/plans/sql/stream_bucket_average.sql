SELECT network, name, timestamp, value
FROM full_series
