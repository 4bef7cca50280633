SELECT *
FROM consumption
WHERE ref_date = (SELECT max(ref_date) FROM consumption)
