SELECT src_file, device_id[:10] AS cut_id, count(DISTINCT device_id) AS n_ids,
    list(DISTINCT device_id ORDER BY device_id) AS device_ids, count(*) AS n_segments
FROM segments WHERE length(device_id) >= 10
GROUP BY ALL HAVING n_ids > 1
