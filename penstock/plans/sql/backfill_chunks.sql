WITH ranges AS (
    SELECT *, date_diff('microsecond', start_at, end_at) // 86400000000 AS whole_days,
           if(whole_days > 30, whole_days // 30, 0) AS last_chunk
    FROM extract_requests
    WHERE start_at <= end_at
)
SELECT request_id, chunk::INT AS chunk, start_at + to_days(30 * chunk) AS chunk_start,
       if(last_chunk = 0, end_at, least(chunk_start + INTERVAL 30 DAY, end_at)) AS chunk_end,
       chunk = last_chunk AS end_included,
       if(last_chunk = 0, end_at, chunk_start + INTERVAL 29 DAY) AS legacy_end
FROM (SELECT *, unnest(range(last_chunk + 1)) AS chunk FROM ranges)
