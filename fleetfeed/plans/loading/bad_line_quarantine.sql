WITH faults AS (
    SELECT *,
        [name FOR name IN field_names IF NOT list_contains(keys_last_first, name)][1] AS absent,
        field_names[list_position([text IS NULL FOR text IN sent], true)] AS first_null
    FROM json_lines WHERE event_time IS NULL
)
SELECT feed, line_id, src_file,
    CASE WHEN raw_line SIMILAR TO ' *' THEN 'blank'
        WHEN object IS NULL THEN 'not_object'
        WHEN absent IS NOT NULL THEN 'missing_field'
        WHEN first_null IS NOT NULL THEN 'null_field'
        ELSE 'bad_time'
    END AS reason,
    if(object IS NULL, NULL, coalesce(absent, first_null)) AS field, raw_line
FROM faults
UNION ALL
SELECT feed, line_id, src_file,
    CASE WHEN raw_line SIMILAR TO ' *' THEN 'blank'
        WHEN event_time IS NULL THEN 'bad_header'
        ELSE 'no_device_id'
    END, NULL, raw_line
FROM frames WHERE NOT is_good
