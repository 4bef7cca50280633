SELECT point_id, measure_datetime, value, count(*) OVER w AS baseline_count, avg(value) OVER w AS baseline_mean,
       if(value > baseline_mean, 'high', 'low') AS direction
FROM sequences
WHERE kind IN ('pressure', 'flow', 'level')
WINDOW w AS (PARTITION BY point_id ORDER BY measure_datetime
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW)
QUALIFY baseline_count >= 12 AND abs(value - baseline_mean) > 4 * stddev_pop(value) OVER w + 0.01
