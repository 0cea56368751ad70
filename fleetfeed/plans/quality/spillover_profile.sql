WITH offsets AS (
    SELECT feed, file_day, (event_time::DATE - file_day)::INTEGER AS day_offset,
        count(*) AS n_records, count(DISTINCT vehicle) AS n_vehicles
    FROM records WHERE file_day IS NOT NULL GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY feed, file_day) AS share,
    if(day_offset = 0, 'new', 'previous') AS moved_to, day_offset NOT IN (0, -1) AS distorted
FROM offsets
