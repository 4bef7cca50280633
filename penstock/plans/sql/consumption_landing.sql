SELECT CASE
           WHEN ref_date IS NULL THEN 'no_ref_date'
           WHEN tag IS NULL OR trim(tag, ' ') = '' THEN 'no_tag'
           WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
           ELSE 'landed'
       END AS outcome,
       ref_date, count(*) AS row_count, count(DISTINCT tag) AS tag_count,
       sum(value) FILTER (isfinite(value)) AS total_value
FROM consumption
GROUP BY ALL
