WITH ranges AS (
    SELECT feed, range_id, [
        CASE WHEN text SIMILAR TO '\d{8}(\d{6})?' AND text > '0001'
            THEN try_strptime(rpad(text, 14, '0'), '%Y%m%d%H%M%S')::DATE
        END FOR text IN [begin_text, end_text]] AS ends
    FROM run_ranges SEMI JOIN feeds USING (feed)
),
covered AS (
    SELECT *, unnest(generate_series(ends[1], ends[2], INTERVAL 1 DAY))::DATE AS target_date
    FROM ranges WHERE ends[1] <= ends[2]
)
SELECT feed, target_date, target_date - 1 AS prev_date,
    strftime(target_date, '%Y%m%d%H%M%S') AS compact_text,
    count(*) AS n_ranges, min(range_id) AS first_range_id
FROM covered GROUP BY ALL
