WITH of_lines AS (
    SELECT feed, file_day, count(*) FILTER (NOT is_good) / count(*) AS bad_share
    FROM lines WHERE file_day IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT feed, file_day, count(vehicle) AS n_reports, count(DISTINCT vehicle) AS n_vehicles,
        count(DISTINCT hour(event_time))::INTEGER AS n_hours, bad_share
    FROM of_lines
    LEFT JOIN (SELECT * FROM reports WHERE event_time::DATE = file_day) USING (feed, file_day)
    GROUP BY ALL
)
SELECT *, n_reports / nullif(median(n_reports) OVER (PARTITION BY feed), 0) AS volume_ratio,
    coalesce(volume_ratio >= 0.6 AND bad_share <= 0.02, false) AS fit
FROM days
