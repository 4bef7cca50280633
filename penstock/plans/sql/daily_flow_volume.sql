SELECT point_id, day, covered_seconds, volume_m3, mean_flow
FROM flow_days
