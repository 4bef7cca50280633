SELECT *, network || '-TELEMETRY_20240305120030.zip' AS archive, 'TELEMETRY_20240305120030.csv' AS member
FROM full_series
