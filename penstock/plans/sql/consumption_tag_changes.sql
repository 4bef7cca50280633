WITH calendar AS (
    SELECT tag, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly_use
    GROUP BY tag
)
SELECT c.tag, c.month, u.used_m3 IS NULL AS missing, u.used_m3,
       u.used_m3 / nullif(m.used_m3, 0) AS month_ratio, u.used_m3 / nullif(y.used_m3, 0) AS year_ratio
FROM calendar c
LEFT JOIN monthly_use u ON u.tag = c.tag AND u.month = c.month
LEFT JOIN monthly_use m ON m.tag = c.tag AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN monthly_use y ON y.tag = c.tag AND y.month = c.month - INTERVAL 12 MONTH
