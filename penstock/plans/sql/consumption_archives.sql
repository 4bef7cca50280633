SELECT datetime, nullif(tag, '') AS tag, value, profit, connections,
       strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.zip') AS archive, strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.csv') AS member
FROM consumption
WHERE ref_date IS NOT NULL
