WITH ids AS (
    SELECT src_file, device_id, count(*) AS n_segments
    FROM segments WHERE length(device_id) >= 10 GROUP BY ALL
),
places AS (
    SELECT src_file, line_id, raw_line, unnest(range(24, length(raw_line))) AS start
    FROM frames WHERE is_good
)
SELECT ids.src_file, device_id, n_segments, count(DISTINCT line_id) AS n_lines, count(*) AS n_hits,
    count(*) FILTER (regexp_matches(
        raw_line[start - 1] || raw_line[start + length(device_id)], '[A-Za-z0-9]')) AS n_inside
FROM ids JOIN places
    ON ids.src_file = places.src_file AND substr(raw_line, start, 10) = device_id[:10]
WHERE substr(raw_line, start, length(device_id)) = device_id
GROUP BY ALL
