WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(regexp_replace(remote_text, '^\x{FEFF}', ''), '\r?\n'),
                          lambda line: line <> '') AS lines
    FROM registry_files
), parsed AS (
    SELECT *, [[if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]
               FOR line IN lines] AS records
    FROM files
), counted AS (
    SELECT *, records[1] AS header, row_number() OVER (PARTITION BY list_name ORDER BY fetched_at, fetch_id) AS place
    FROM parsed
    WHERE len(records) > 1 AND list_has_all(records[1], ['type', 'Subnet', 'Sensor'])
), entries AS (
    SELECT DISTINCT list_name, place, fields[list_position(header, 'type')] AS type,
           fields[list_position(header, 'Subnet')] AS subnet, fields[list_position(header, 'Sensor')] AS sensor
    FROM (SELECT list_name, place, header, unnest(records[2:]) AS fields FROM counted)
    WHERE type <> '' AND subnet <> '' AND sensor <> ''
), runs AS (
    SELECT list_name, type, subnet, sensor, min(place) AS first_place, max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY list_name, type, subnet, sensor ORDER BY place) AS run
          FROM entries)
    GROUP BY list_name, type, subnet, sensor, run
)
SELECT r.list_name, type, subnet, sensor,
       opening.fetch_id AS first_fetch_id, opening.fetched_at AS valid_from, closing.fetched_at AS valid_to
FROM runs r
JOIN counted opening ON opening.list_name = r.list_name AND opening.place = first_place
LEFT JOIN counted closing ON closing.list_name = r.list_name AND closing.place = last_place + 1
