WITH files AS (
    SELECT fetch_id,
           [list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> '')
            FOR body IN [remote_text, local_text]] AS texts
    FROM registry_files
), parsed AS (
    SELECT fetch_id, if(len(texts[1]) = 1, 'local', 'remote') AS origin,
           [[if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]
            FOR line IN if(len(texts[1]) = 1, texts[2], texts[1])] AS records
    FROM files
), marked AS (
    SELECT *, records[1] AS header,
           CASE
               WHEN coalesce(len(records), 0) = 0 THEN 'unreadable'
               WHEN NOT list_has_all(records[1], ['type', 'Sensor']) THEN 'missing_column'
               WHEN len(records) = 1 THEN 'empty'
               ELSE 'ok'
           END AS status
    FROM parsed
)
SELECT fetch_id, line_no::INT AS line_no, origin, status,
       nullif(records[line_no + 1][list_position(header, 'type')], '') AS type,
       nullif(records[line_no + 1][list_position(header, 'Subnet')], '') AS subnet,
       nullif(records[line_no + 1][list_position(header, 'Sensor')], '') AS sensor
FROM (SELECT *, unnest(range(1, len(records))) AS line_no FROM marked WHERE status = 'ok')
UNION ALL
SELECT fetch_id, 0, origin, status, NULL, NULL, NULL
FROM marked
WHERE status <> 'ok'
