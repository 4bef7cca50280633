SELECT point_id, day, step_count, restarts, volume_m3, closing_value
FROM counter_days
