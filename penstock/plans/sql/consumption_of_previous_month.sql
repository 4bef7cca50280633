SELECT *
FROM consumption
WHERE ref_date = '2024-02-01'
