SELECT line_id, event_time::DATE AS log_date,
    row_number() OVER (PARTITION BY event_time::DATE ORDER BY raw_line, line_id) AS line_no,
    raw_line
FROM frames WHERE is_good
