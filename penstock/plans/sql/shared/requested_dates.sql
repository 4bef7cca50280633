SELECT request_id, month_text, defaulted, CASE WHEN year(parsed) > 0 THEN parsed::DATE END AS ref_date
FROM (
    SELECT *, coalesce(month_text, '') = '' AS defaulted,
           CASE
               WHEN defaulted THEN date_trunc('month', requested_at) - INTERVAL 1 MONTH
               WHEN regexp_full_match(month_text, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|(\d\d?/)?\d\d?/\d{4}')
                   THEN try_strptime(month_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%m/%Y'])
           END AS parsed
    FROM consumption_requests
)
