SELECT ref_date, strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.zip') AS archive, count(*) AS row_count,
       sum(value) AS total_value, sum(profit) AS total_profit, try_cast(sum(connections) AS BIGINT) AS total_connections
FROM consumption
WHERE ref_date IS NOT NULL
GROUP BY ref_date
