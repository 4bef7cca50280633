SELECT ref_date, datetime, nullif(tag, '') AS tag, value, profit, connections
FROM consumption
WHERE ref_date IS NOT NULL
