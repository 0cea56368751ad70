WITH sizes AS (
    SELECT feed, src_file, count(*) AS n, sum(strlen(raw_line) + 1) AS total,
        max(strlen(raw_line)) AS longest
    FROM raw_lines GROUP BY ALL
)
SELECT feed, src_file,
    CASE WHEN regexp_full_match(src_file, file_pattern)
        THEN try_cast(regexp_replace(src_file, file_pattern, day_from_name) AS DATE)
    END AS file_day,
    coalesce(is_listed, false) AS listed, coalesce(n, 0) AS n_lines,
    coalesce(total, 0)::BIGINT AS n_bytes, coalesce(longest, 0) AS max_line_bytes
FROM sizes
FULL JOIN (SELECT DISTINCT *, true AS is_listed FROM template_files) USING (feed, src_file)
JOIN feeds USING (feed)
