SELECT feed, vehicle, min(file_day) AS first_day, max(file_day) AS last_day,
    count(DISTINCT src_file) AS n_days, count(*) AS n_reports, max(file_day) = latest_day AS active
FROM reports JOIN (SELECT feed, max(file_day) AS latest_day FROM files GROUP BY feed) USING (feed)
WHERE file_day IS NOT NULL
GROUP BY feed, vehicle, latest_day
