WITH marked AS (
    SELECT device_id, event_time, event_time - lag(event_time) OVER (
        PARTITION BY device_id ORDER BY event_time) > INTERVAL 600 SECOND AS follows_gap
    FROM segments
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY device_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS n_segments
FROM numbered GROUP BY device_id, session_no
