SELECT *
FROM consumption
WHERE ref_date IN (SELECT ref_date FROM requested_dates)
UNION ALL BY NAME
SELECT request_id AS invalid_request_id, month_text AS invalid_text
FROM requested_dates
WHERE ref_date IS NULL
