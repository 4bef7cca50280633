SELECT datetime, nullif(tag, '') AS tag, value, profit, connections,
       'CONSUMPTION_2024_02_01.zip' AS archive, 'CONSUMPTION_2024_02_01.csv' AS member
FROM consumption
WHERE ref_date = '2024-02-01'
