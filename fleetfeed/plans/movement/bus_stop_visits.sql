WITH buses AS (
    SELECT *, [value['routeName'], value['is_link_up'], value['currentStop']] AS stop
    FROM records WHERE feed = 'bus'
),
marked AS (
    SELECT *, stop IS DISTINCT FROM lag(stop) OVER bus
        OR epoch(event_time - lag(event_time) OVER bus) > 600 AS arrives
    FROM buses WINDOW bus AS (PARTITION BY src_file, vehicle ORDER BY event_time, line_id)
),
numbered AS (
    SELECT *, count(*) FILTER (arrives) OVER (
        PARTITION BY src_file, vehicle ORDER BY event_time, line_id) AS visit
    FROM marked
),
visits AS (
    SELECT min(line_id) FILTER (arrives) AS first_line_id, src_file, vehicle AS vehicle_no,
        stop[1] AS route_name, stop[2] AS is_link_up, stop[3] AS current_stop,
        min(event_time) AS arrived_at, count(*) AS n_records,
        epoch(max(event_time) - min(event_time))::BIGINT AS dwell_seconds
    FROM numbered GROUP BY src_file, vehicle, visit, stop
)
SELECT *, epoch(arrived_at - lag(arrived_at) OVER (
    PARTITION BY src_file, route_name, is_link_up, current_stop
    ORDER BY arrived_at, first_line_id))::BIGINT AS headway_seconds
FROM visits
