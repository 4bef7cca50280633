SELECT run_id, started_at, date_trunc('second', started_at) - to_hours(lookback_hours) AS covers_from
FROM export_runs
WHERE succeeded
