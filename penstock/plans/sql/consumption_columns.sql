SELECT datetime, tag, value, profit, connections
FROM consumption
