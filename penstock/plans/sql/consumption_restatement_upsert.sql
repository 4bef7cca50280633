SELECT tag, datetime, value, profit, connections, ref_date,
       min(ref_date) OVER (PARTITION BY tag, datetime) AS first_ref_date
FROM consumption
WHERE tag IS NOT NULL AND datetime IS NOT NULL AND ref_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tag, datetime
    ORDER BY ref_date DESC, value DESC NULLS LAST, profit DESC NULLS LAST, connections DESC NULLS LAST
) = 1
