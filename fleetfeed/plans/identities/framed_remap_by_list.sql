WITH split AS (
    SELECT *, [raw_line[:23]] || regexp_extract_all(raw_line[24:], '[\pL\pN]+|[^\pL\pN]') AS parts
    FROM frames WHERE is_good
),
tokens AS (
    SELECT line_id, src_file, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM split
),
entries AS (SELECT * FROM current_entries WHERE feed = 'framed' AND old_id SIMILAR TO '[\pL\pN]+')
SELECT line_id, src_file, count(new_id) AS n_replaced,
    string_agg(coalesce(new_id, token), '' ORDER BY place) AS out_line
FROM tokens LEFT JOIN entries ON old_id = token
GROUP BY ALL
