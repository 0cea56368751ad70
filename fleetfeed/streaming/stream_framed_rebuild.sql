SELECT line_id, segment_no, '2016-12-02' || header[11:] AS new_header,
    coalesce(entry.new_id, device_id) AS new_id,
    '*' || array_to_string([fields[1], coalesce(entry.new_id, device_id)] || fields[3:-2], ',')
        || '#' AS new_segment,
    true AS synthetic
FROM segments LEFT JOIN current_entries entry ON entry.feed = 'framed' AND entry.old_id = device_id
