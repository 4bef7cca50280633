SELECT tag, date_trunc('month', ref_date)::DATE AS month, sum(value) AS used_m3
FROM (SELECT DISTINCT * FROM consumption)
WHERE tag IS NOT NULL AND ref_date IS NOT NULL AND isfinite(value)
GROUP BY ALL
