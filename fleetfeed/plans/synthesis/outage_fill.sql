WITH quarters AS (
    SELECT feed, src_file, file_day, slot, file_day + slot * INTERVAL 15 MINUTE AS start_time
    FROM (SELECT *, unnest(range(96)) AS slot FROM files WHERE file_day IS NOT NULL)
),
counts AS (
    SELECT quarters.*, count(event_time) AS n
    FROM quarters LEFT JOIN reports ON reports.src_file = quarters.src_file
        AND reports.feed = quarters.feed
        AND time_bucket(INTERVAL 15 MINUTE, event_time) = start_time
    GROUP BY ALL
),
weak AS (
    SELECT *, slot - row_number() OVER (PARTITION BY feed, file_day ORDER BY slot) AS outage
    FROM (SELECT *, median(n) OVER (PARTITION BY feed, slot) AS usual FROM counts)
    WHERE 5 * n < usual
),
offers AS (
    SELECT weak.feed, min(weak.start_time) AS start_time,
        max(weak.start_time) + INTERVAL 15 MINUTE AS end_time,
        other.src_file AS template_file, other.file_day AS template_day,
        sum(other.n)::BIGINT AS n_reports, sum(usual - weak.n) AS n_missing
    FROM weak JOIN (FROM counts SEMI JOIN templates USING (feed, src_file)) other USING (feed, slot)
    WHERE other.file_day != weak.file_day
    GROUP BY weak.feed, weak.file_day, outage, other.src_file, other.file_day
    HAVING sum(other.n) > 0
),
outages AS (
    SELECT feed, min(start_time) AS start_time, max(start_time) + INTERVAL 15 MINUTE AS end_time
    FROM weak GROUP BY feed, file_day, outage
)
SELECT feed, start_time, end_time, template_file, coalesce(n_reports, 0) AS n_reports,
    template_file IS NOT NULL AS synthetic
FROM outages LEFT JOIN offers USING (feed, start_time, end_time)
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, start_time ORDER BY abs(n_missing - offers.n_reports), template_day
)
