SELECT request_id, month_text, ref_date, defaulted, coalesce(n, 0) AS row_count,
       CASE WHEN ref_date IS NULL THEN 'invalid' WHEN n IS NULL THEN 'empty' ELSE 'ready' END AS status
FROM requested_dates
LEFT JOIN (SELECT ref_date, count(*) AS n FROM consumption GROUP BY ALL) USING (ref_date)
