SELECT line_id, segment_no, src_file, file_day, header, event_time AS received_at,
    CASE WHEN header LIKE '%/%:%' THEN split_part(header[instr(header, '/') + 1:], ':', 1)
    END AS address,
    fields[1] AS code, device_id,
    CASE WHEN fields[3] SIMILAR TO '\d{14}' AND fields[3] > '0001'
        THEN try_strptime(fields[3], '%Y%m%d%H%M%S')
    END AS device_time,
    fields
FROM segments
