WITH of_lines AS (
    SELECT feed, src_file, count(*) AS n_lines, count(*) FILTER (NOT is_good) AS n_bad
    FROM lines GROUP BY ALL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY feed, src_file, vehicle) AS n FROM reports
)
SELECT feed, src_file, n_lines, n_bad, count(vehicle) AS n_reports,
    count(DISTINCT vehicle) AS n_vehicles, count(DISTINCT identity) AS n_identities,
    first(vehicle ORDER BY n DESC, vehicle) AS top_vehicle, coalesce(max(n), 0) AS top_reports,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM of_lines LEFT JOIN counted USING (feed, src_file)
GROUP BY ALL
