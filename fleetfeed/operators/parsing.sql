-- The terms that all statements share, for DuckDB: lines, records, fixes, segments and reports.
WITH raw_lines AS (
    SELECT 'taxi' AS feed, * FROM taxi_lines
    UNION ALL SELECT 'bus', * FROM bus_lines
    UNION ALL SELECT 'framed', * FROM framed_lines
),
feeds (feed, file_pattern, day_from_name, field_names) AS (
    VALUES
        ('taxi', 'FCDGPS_(\d\d)-(\d\d)-(\d\d)\.txt', '20\3-\2-\1',
         ['id', 'time', 'lon', 'speed', 'dir', 'status', 'alt', 'vehicleType', 'carry',
          'vehicleNo', 'lat']),
        ('bus', 'BUSGPS_(\d\d)-(\d\d)-(\d\d)\.txt', '20\3-\2-\1',
         ['lastPosition', 'time', 'lon', 'vehicleId', 'speed', 'currentStop', 'vehicleCode',
          'is_link_up', 'routeName', 'vehicleNo', 'lat']),
        ('framed', 'FcdBusProxyMessage\.(\d{4}-\d\d-\d\d)\.log', '\1', [])
),
files AS (
    SELECT feed, src_file,
        CASE WHEN regexp_full_match(src_file, file_pattern)
            THEN try_cast(regexp_replace(src_file, file_pattern, day_from_name) AS DATE)
        END AS file_day
    FROM (SELECT DISTINCT feed, src_file FROM raw_lines) JOIN feeds USING (feed)
),
templates AS (
    SELECT * FROM files SEMI JOIN template_files USING (feed, src_file) WHERE file_day IS NOT NULL
),
json_tokens AS (
    SELECT *, regexp_extract_all(raw_line, '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|\w+|\S') AS tokens
    FROM raw_lines WHERE feed != 'framed'
),
-- DuckDB accepts NaN and trailing commas, and respells numbers unless they are quoted first.
json_objects AS (
    SELECT * EXCLUDE (tokens),
        CASE WHEN tokens[1] = '{' AND json_valid(raw_line) AND NOT regexp_matches(
            array_to_string([if(t[1] = '"', '"', t) FOR t IN tokens], ''), '(?i),[]}]|nan|inf')
        THEN array_to_string([if(t SIMILAR TO '-?\d.*', '"' || t || '"', t) FOR t IN tokens], '')
        END AS object
    FROM json_tokens
),
json_members AS (
    SELECT *,
        list_reverse(json_keys(object)) AS keys_last_first,
        list_reverse(json_extract_string(object, '$.*')) AS values_last_first
    FROM json_objects
),
json_values AS (
    SELECT json_members.*, field_names,
        [values_last_first[list_position(keys_last_first, name)] FOR name IN field_names] AS sent
    FROM json_members JOIN feeds USING (feed)
),
json_lines AS (
    SELECT *,
        regexp_extract(sent[2], '^[^ ]* [^ ]*') AS time_text,
        CASE WHEN list_count(sent) = 11
            AND time_text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            AND time_text > '0001'
            THEN try_cast(time_text AS TIMESTAMP)
        END AS event_time
    FROM json_values
),
record_values AS (
    SELECT feed, line_id, src_file, file_day, raw_line, event_time, field_names,
        map(field_names, [sent[1], time_text] || sent[3:]) AS value
    FROM json_lines JOIN files USING (feed, src_file) WHERE event_time IS NOT NULL
),
records AS (
    SELECT *,
        value[if(feed = 'taxi', 'id', 'vehicleNo')] AS vehicle,
        to_json(value)::VARCHAR AS standard_line,
        map(field_names, [
            if(text SIMILAR TO '-?\d+(\.\d+)?', try_cast(text AS DOUBLE), NULL)
            FOR text IN map_values(value)
        ]) AS number,
        if(number['lon'] IS NULL, NULL, try_cast(value['lon'] AS DECIMAL(33, 28))) AS exact_lon,
        if(number['lat'] IS NULL, NULL, try_cast(value['lat'] AS DECIMAL(33, 28))) AS exact_lat,
        coalesce(
            abs(exact_lon) <= 180 AND abs(exact_lat) <= 90 AND (exact_lon != 0 OR exact_lat != 0),
            false
        ) AS is_fix
    FROM record_values
),
fixes AS (
    SELECT *,
        number['lon'] AS lon,
        number['lat'] AS lat,
        floor(exact_lon * 100)::INTEGER AS cell_x,
        floor(exact_lat * 100)::INTEGER AS cell_y
    FROM records WHERE is_fix
),
framed_pieces AS (
    SELECT *, string_split(rtrim(raw_line, '*'), '*') AS pieces
    FROM raw_lines JOIN files USING (feed, src_file) WHERE feed = 'framed'
),
frames AS (
    SELECT *,
        pieces[1] AS header,
        CASE WHEN raw_line[:23] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
            AND raw_line > '0001' THEN try_cast(raw_line[:23] AS TIMESTAMP)
        END AS event_time,
        event_time IS NOT NULL AND NOT list_contains(
            [split_part(piece, ',', 2) FOR piece IN pieces[2:-2]], '') AS is_good
    FROM framed_pieces
),
segments AS (
    SELECT *, string_split(rtrim(segment, ','), ',') AS fields, fields[2] AS device_id
    FROM (
        SELECT feed, line_id, src_file, file_day, header, event_time,
            unnest(pieces[2:-2]) AS segment,
            generate_subscripts(pieces[2:-2], 1)::INTEGER AS segment_no
        FROM frames WHERE is_good
    )
),
lines AS (
    SELECT feed, line_id, src_file, file_day, raw_line, event_time IS NOT NULL AS is_good
    FROM json_lines JOIN files USING (feed, src_file)
    UNION ALL SELECT feed, line_id, src_file, file_day, raw_line, is_good FROM frames
),
reports AS (
    SELECT feed, line_id, src_file, file_day, event_time, vehicle,
        if(feed = 'bus', [vehicle, value['vehicleId'], value['vehicleCode']], [vehicle]) AS identity
    FROM records
    UNION ALL
    SELECT feed, line_id, src_file, file_day, event_time, device_id, [device_id] FROM segments
),
usable_rows AS (
    SELECT * FROM id_maps
    WHERE feed IN ('taxi', 'framed') AND old_id IS NOT NULL AND new_id IS NOT NULL
),
current_entries AS (
    SELECT feed, old_id, arg_max(new_id, map_id) AS new_id FROM usable_rows GROUP BY ALL
)
