SELECT feed, src_file, count(*) AS n_lines, bool_and(is_good) AS accepted,
    if(bool_and(is_good), count(*), 0) AS n_loaded,
    min(line_id) FILTER (NOT is_good) AS bad_line_id,
    min(line_no) FILTER (NOT is_good) AS bad_line_no,
    arg_min(raw_line, line_id) FILTER (NOT is_good) AS bad_line
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, src_file ORDER BY line_id) AS line_no FROM lines
)
GROUP BY feed, src_file
