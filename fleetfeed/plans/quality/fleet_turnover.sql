WITH fleets AS (
    SELECT feed, file_day, list_distinct(list(vehicle)) AS fleet
    FROM files LEFT JOIN reports USING (feed, file_day) WHERE file_day IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, lag(file_day) OVER days AS prior_day, lag(fleet, 1, []) OVER days AS prior_fleet,
        coalesce(flatten(list(fleet) OVER (
            days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS seen
    FROM fleets WINDOW days AS (PARTITION BY feed ORDER BY file_day)
)
SELECT feed, file_day, prior_day, len(fleet) AS n_vehicles,
    len([v FOR v IN fleet IF NOT list_contains(prior_fleet, v)]) AS n_joined,
    len([v FOR v IN prior_fleet IF NOT list_contains(fleet, v)]) AS n_left,
    len([v FOR v IN fleet IF NOT list_contains(seen, v)]) AS n_first_seen
FROM compared
