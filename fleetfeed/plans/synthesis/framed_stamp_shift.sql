WITH split AS (
    SELECT line_id, src_file, (DATE '2016-12-02' - file_day)::INTEGER AS shift_days,
        len(pieces) AS trailer_no, string_split('2016-12-02' || raw_line[11:], '*') AS all_pieces
    FROM frames WHERE is_good AND file_day IS NOT NULL
),
parts AS (
    SELECT * EXCLUDE (all_pieces), string_split(unnest(all_pieces), ',') AS fields,
        generate_subscripts(all_pieces, 1) AS place
    FROM split
),
shifted AS (
    SELECT *, CASE WHEN place > 1 AND place < trailer_no AND fields[3] SIMILAR TO '\d{14}'
        AND fields[3] > '0001'
        THEN try_strptime(fields[3], '%Y%m%d%H%M%S') + to_days(shift_days)
    END AS moved, if(year(moved) BETWEEN 1 AND 9999, strftime(moved, '%Y%m%d%H%M%S'), NULL) AS stamp
    FROM parts
)
SELECT line_id, src_file, shift_days, count(stamp) AS n_shifted,
    string_agg(
        array_to_string(if(stamp IS NULL, fields, fields[:2] || [stamp] || fields[4:]), ','),
        '*' ORDER BY place) AS out_line,
    true AS synthetic
FROM shifted GROUP BY ALL
