WITH cleaned AS (
    SELECT date_trunc('month', ref_date)::DATE AS month, tag, connections,
           CASE WHEN isfinite(value) THEN value END AS used, CASE WHEN isfinite(profit) THEN profit END AS earned
    FROM (SELECT DISTINCT * FROM consumption)
    WHERE ref_date IS NOT NULL
)
SELECT month, count(*) AS row_count, count(DISTINCT tag) AS tag_count,
       sum(used) AS total_value, sum(earned) AS total_profit, try_cast(sum(connections) AS BIGINT) AS total_connections,
       sum(used) FILTER (connections > 0)
           / sum(connections) FILTER (connections > 0 AND used IS NOT NULL) AS value_per_connection,
       sum(earned) FILTER (used > 0) / sum(used) FILTER (used > 0 AND earned IS NOT NULL) AS profit_per_m3
FROM cleaned
GROUP BY month
