WITH steps AS (
    SELECT *, value['vehicleNo'] AS vehicle_no,
        2 * 6371 * asin(sqrt(
            sin(radians(lat - lag(lat) OVER taxi) / 2) ** 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER taxi))
                * sin(radians(lon - lag(lon) OVER taxi) / 2) ** 2)) AS km,
        coalesce(lag(value['carry']) OVER taxi = '1'
            AND epoch(event_time - lag(event_time) OVER taxi) <= 600, false) AS goes_on
    FROM fixes WHERE feed = 'taxi'
    WINDOW taxi AS (PARTITION BY src_file, vehicle, value['vehicleNo'] ORDER BY event_time, line_id)
),
hired AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER taxi AS trip, row_number() OVER taxi AS place
    FROM steps WHERE value['carry'] = '1'
    WINDOW taxi AS (PARTITION BY src_file, vehicle, vehicle_no ORDER BY event_time, line_id)
)
SELECT arg_min(line_id, place) AS start_line_id, src_file, vehicle AS id, vehicle_no,
    min(event_time) AS start_time, max(event_time) AS end_time,
    arg_min(lon, place) AS start_lon, arg_min(lat, place) AS start_lat,
    arg_max(lon, place) AS end_lon, arg_max(lat, place) AS end_lat,
    count(*) AS n_fixes, sum(km) FILTER (goes_on) AS length_km
FROM hired GROUP BY src_file, vehicle, vehicle_no, trip HAVING n_fixes > 1
