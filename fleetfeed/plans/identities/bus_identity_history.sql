WITH marked AS (
    SELECT *, identity IS DISTINCT FROM lag(identity) OVER (
        PARTITION BY vehicle ORDER BY event_time, line_id) AS is_change
    FROM reports WHERE feed = 'bus'
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (
        PARTITION BY vehicle ORDER BY event_time, line_id) AS version
    FROM marked
)
SELECT vehicle AS vehicle_no, version, identity[2] AS vehicle_id, identity[3] AS vehicle_code,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY vehicle ORDER BY version) AS valid_to,
    count(*) AS n_records
FROM numbered GROUP BY vehicle, version, identity
