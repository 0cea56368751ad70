WITH marks AS (
    SELECT DISTINCT file_day, [value['time'][12:], value['lon'], value['lat']] AS mark
    FROM fixes WHERE feed = 'taxi' AND file_day IS NOT NULL
),
labels AS (
    SELECT file_day, bool_and(value['vehicleNo'] = vehicle) AS relabelled
    FROM records WHERE feed = 'taxi' GROUP BY ALL
),
days AS (
    SELECT *, count(*) OVER (PARTITION BY file_day) AS n FROM marks JOIN labels USING (file_day)
)
SELECT a.file_day AS day_a, b.file_day AS day_b, a.n AS n_marks_a, b.n AS n_marks_b,
    count(*) AS n_shared, count(*) / min(least(a.n, b.n)) AS overlap,
    a.relabelled AS relabelled_a, b.relabelled AS relabelled_b
FROM days a JOIN days b ON a.mark = b.mark AND a.file_day < b.file_day
GROUP BY ALL HAVING overlap >= 0.5
