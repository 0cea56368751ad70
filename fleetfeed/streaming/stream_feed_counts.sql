SELECT feed, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS n_reports,
    count(DISTINCT vehicle) AS n_vehicles, count(*) FILTER (event_time::DATE != file_day) AS n_stray
FROM reports GROUP BY ALL
