WITH sent AS (
    SELECT file_day, device_id, split_part(header[instr(header, '/') + 1:], ':', 1) AS address,
        count(*) AS n_segments
    FROM segments WHERE file_day IS NOT NULL AND header LIKE '%/%:%' GROUP BY ALL
),
main AS (
    SELECT * FROM sent
    QUALIFY row_number() OVER (
        PARTITION BY file_day, device_id ORDER BY n_segments DESC, address) = 1
),
elsewhere AS (
    SELECT used.file_day, used.address, sent.device_id AS candidate, sum(n_segments) AS n
    FROM (SELECT DISTINCT file_day, address FROM main) used
    JOIN sent ON sent.address = used.address AND sent.file_day != used.file_day
    GROUP BY ALL
),
guesses AS (
    SELECT file_day, address, first(candidate ORDER BY n DESC, candidate) AS guessed_id,
        count(*) AS n_found
    FROM elsewhere GROUP BY ALL
)
SELECT main.*, guessed_id, coalesce(n_found, 0) AS n_candidates,
    guessed_id IS NOT DISTINCT FROM device_id AS exposed
FROM main LEFT JOIN guesses USING (file_day, address)
