SELECT strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.zip') AS archive,
       datetime, nullif(tag, '') AS tag, value, profit, connections
FROM consumption
WHERE ref_date IN (SELECT ref_date FROM requested_dates)
