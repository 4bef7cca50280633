SELECT month, (row_number() OVER (PARTITION BY month ORDER BY used_m3 DESC, tag))::INT AS rank, tag, used_m3,
       used_m3 / nullif(sum(used_m3) OVER (PARTITION BY month), 0) AS share
FROM monthly_use
QUALIFY rank <= 10
