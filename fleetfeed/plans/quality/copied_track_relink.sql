WITH marks AS (
    SELECT *, count(*) OVER (PARTITION BY file_day, vehicle) AS n
    FROM (
        SELECT DISTINCT file_day, vehicle, [value['time'][12:], value['lon'], value['lat']] AS mark
        FROM fixes WHERE feed = 'taxi' AND file_day IS NOT NULL
    )
),
pairs AS (
    SELECT a.file_day AS day_a, a.vehicle AS id_a, b.file_day AS day_b, b.vehicle AS id_b,
        count(*) AS n_shared, a.n AS n_marks_a, b.n AS n_marks_b
    FROM marks a JOIN marks b ON a.mark = b.mark AND a.file_day < b.file_day GROUP BY ALL
)
SELECT * FROM pairs WHERE n_shared >= 3
QUALIFY row_number() OVER (PARTITION BY day_a, id_a, day_b ORDER BY n_shared DESC, id_b) = 1
