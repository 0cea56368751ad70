SELECT src_file, device_id, count(*) AS n_segments,
    min(event_time) AS first_time, max(event_time) AS last_time,
    string_agg(header || '*' || segment, '@' ORDER BY event_time, line_id, segment_no) AS trajectory
FROM segments GROUP BY ALL
