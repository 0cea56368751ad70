WITH quarters AS (
    SELECT *, file_day + to_minutes(15 * quarter) AS start
    FROM (SELECT *, unnest(range(96)) AS quarter FROM files WHERE file_day IS NOT NULL)
),
counted AS (
    SELECT feed, src_file, quarter, start, count(vehicle) AS n
    FROM quarters
    LEFT JOIN (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS start FROM reports)
        USING (feed, src_file, start)
    GROUP BY ALL
),
rated AS (SELECT *, median(n) OVER (PARTITION BY feed, quarter) AS usual FROM counted),
numbered AS (
    SELECT *, count(*) FILTER (5 * n >= usual) OVER (
        PARTITION BY feed, src_file ORDER BY quarter) AS run
    FROM rated
)
SELECT feed, min(start) AS start_time, max(start) + INTERVAL 15 MINUTE AS end_time, src_file,
    sum(n)::BIGINT AS n_reports, sum(usual) AS usual_reports
FROM numbered WHERE 5 * n < usual GROUP BY feed, src_file, run
