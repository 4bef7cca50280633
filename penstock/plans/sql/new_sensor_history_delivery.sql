WITH parsed AS (
    SELECT fetched_at,
           [[if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(remote_text, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS records
    FROM registry_files
), entries AS (
    SELECT fetched_at, record[list_position(header, 'type')] AS network,
           replace(record[list_position(header, 'Sensor')], 'SEN_', '') AS digits
    FROM (SELECT fetched_at, records[1] AS header, unnest(records[2:]) AS record FROM parsed)
), first_listed AS (
    SELECT network, try_cast(trim(digits, ' ') AS BIGINT) AS point_id, min(fetched_at) AS listed_at
    FROM entries
    WHERE network IN ('AGUA', 'ESGOTO') AND regexp_full_match(digits, ' *[0-9]+ *')
    GROUP BY ALL
)
SELECT network, 'SEN_' || point_id AS name, timestamp, avg(clamped) AS value, listed_at
FROM point_readings
JOIN first_listed USING (point_id)
JOIN installed USING (point_id)
WHERE timestamp < listed_at
GROUP BY network, point_id, timestamp, listed_at
