SELECT feed, src_file, hour(event_time)::INTEGER AS hour_of_day, cell_x, cell_y,
    count(*) AS n_fixes, count(DISTINCT vehicle) AS n_vehicles, avg(number['speed']) AS mean_speed
FROM fixes GROUP BY ALL
