SELECT point_id, measure_datetime, calculated_measure, received_at,
       min(received_at) OVER (PARTITION BY point_id, measure_datetime) AS first_received_at
FROM point_readings
QUALIFY row_number() OVER (PARTITION BY point_id, measure_datetime
                           ORDER BY received_at DESC, calculated_measure DESC NULLS LAST) = 1
