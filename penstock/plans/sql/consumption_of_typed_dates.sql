SELECT *
FROM consumption
WHERE ref_date IN (SELECT ref_date FROM requested_dates WHERE month_text LIKE '%-%' OR month_text LIKE '%/%/%')
