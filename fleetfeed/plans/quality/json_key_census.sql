WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS n_objects,
        unnest(list_distinct(keys_last_first)) AS json_key
    FROM json_lines WHERE object IS NOT NULL
)
SELECT feed, json_key, list_contains(field_names, json_key) AS known, count(*) AS n_lines,
    count(*) - count(values_last_first[list_position(keys_last_first, json_key)]) AS n_null,
    min(n_objects) - count(*) AS n_absent, count(DISTINCT src_file) AS n_files
FROM members GROUP BY ALL
