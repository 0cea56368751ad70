WITH of_lines AS (
    SELECT src_file, count(*) FILTER (NOT is_good) AS n_bad,
        count(*) FILTER (is_good AND len(pieces) > 1 AND pieces[-1] LIKE '%#') AS n_trailer_frames
    FROM frames GROUP BY ALL
),
placed AS (
    SELECT *, count(*) OVER device AS n,
        row_number() OVER (device ORDER BY event_time, line_id, segment_no) NOT IN (1, n) AS kept
    FROM segments WINDOW device AS (PARTITION BY src_file, device_id)
)
SELECT src_file, n_bad, n_trailer_frames, count(device_id) AS n_segments,
    count(DISTINCT device_id) AS n_devices, count(DISTINCT device_id) FILTER (n < 3) AS n_vanished,
    count(*) FILTER (kept) AS n_kept, count(DISTINCT header[11:]) FILTER (kept) AS n_out_lines,
    count(*) FILTER (kept AND len(fields) >= 3 AND fields[-1] NOT LIKE '%#') AS n_open_ended
FROM of_lines LEFT JOIN placed USING (src_file) GROUP BY ALL
