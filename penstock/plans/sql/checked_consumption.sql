SELECT datetime, tag, value, profit, connections, ref_date
FROM consumption
