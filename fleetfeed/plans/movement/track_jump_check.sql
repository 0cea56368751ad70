WITH steps AS (
    SELECT *,
        2 * 6371 * asin(sqrt(
            sin(radians(lat - lag(lat) OVER track) / 2) ** 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
                * sin(radians(lon - lag(lon) OVER track) / 2) ** 2)) AS km,
        epoch(event_time - lag(event_time) OVER track) AS seconds,
        km > 1 AND (seconds = 0 OR km / seconds * 3600 > 200) AS is_jump
    FROM fixes WINDOW track AS (PARTITION BY feed, src_file, vehicle ORDER BY event_time, line_id)
)
SELECT feed, src_file, vehicle, count(*) AS n_fixes, count(*) FILTER (is_jump) AS n_jumps,
    first(line_id ORDER BY event_time, line_id) FILTER (is_jump) AS first_jump_line_id,
    coalesce(sum(km) FILTER (NOT is_jump), 0) AS driven_km
FROM steps GROUP BY ALL
