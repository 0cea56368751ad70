WITH identities AS (
    SELECT src_file, vehicle AS vehicle_no, identity[2] AS vehicle_id, identity[3] AS vehicle_code,
        count(*) AS n_records, min(event_time) AS first_time, max(event_time) AS last_time
    FROM reports WHERE feed = 'bus' GROUP BY ALL
)
SELECT src_file, vehicle_no, vehicle_id, vehicle_code, count(*) OVER plate AS n_identities,
    n_records, first_time, last_time,
    row_number() OVER (plate ORDER BY n_records DESC, vehicle_id, vehicle_code) = 1 AS is_main
FROM identities
WINDOW plate AS (PARTITION BY src_file, vehicle_no)
QUALIFY n_identities > 1
