WITH shares AS (
    SELECT feed, file_day, [hour(event_time), cell_x, cell_y] AS bin,
        count(*) / sum(count(*)) OVER (PARTITION BY feed, file_day) AS share
    FROM fixes WHERE file_day IS NOT NULL GROUP BY feed, file_day, bin
),
differences AS (
    SELECT feed, least(file_day, other_day) AS day_a, greatest(file_day, other_day) AS day_b, bin,
        abs(sum(if(file_day < other_day, share, -share))) AS difference, count(*) AS n_days
    FROM shares JOIN (SELECT DISTINCT feed, file_day AS other_day FROM shares) USING (feed)
    WHERE file_day != other_day GROUP BY ALL
)
SELECT feed, day_a, day_b, sum(difference) / 2 AS distance,
    count(*) FILTER (n_days = 2) AS n_shared_bins
FROM differences GROUP BY ALL
