WITH lags AS (
    SELECT src_file, device_id,
        CASE WHEN fields[3] SIMILAR TO '\d{14}' AND fields[3] > '0001'
            THEN epoch(date_trunc('second', event_time) - try_strptime(fields[3], '%Y%m%d%H%M%S'))
        END::BIGINT AS lag
    FROM segments
)
SELECT src_file, device_id, count(*) AS n_segments, count(lag) AS n_stamped,
    min(lag) AS least_lag_seconds, max(lag) AS most_lag_seconds,
    CASE WHEN n_stamped = 0 THEN 'unknown'
        WHEN least_lag_seconds < -300 THEN 'ahead'
        WHEN least_lag_seconds > 300 THEN 'behind'
        ELSE 'right'
    END AS clock
FROM lags GROUP BY src_file, device_id
