WITH copies AS (
    SELECT feed, src_file,
        row_number() OVER (PARTITION BY feed, standard_line, src_file ORDER BY line_id) AS in_file,
        row_number() OVER (
            PARTITION BY feed, standard_line ORDER BY file_day NULLS LAST, src_file, line_id
        ) AS in_feed
    FROM records
)
SELECT feed, src_file, count(*) AS n_records,
    count(*) FILTER (in_file > 1) AS n_repeats,
    count(*) FILTER (in_file = 1 AND in_feed > 1) AS n_seen_before,
    count(*) FILTER (in_feed = 1) AS n_new
FROM copies GROUP BY ALL
