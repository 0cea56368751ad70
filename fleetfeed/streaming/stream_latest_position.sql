SELECT feed, vehicle, line_id, event_time, lon, lat, number['speed'] AS speed
FROM fixes
QUALIFY row_number() OVER (PARTITION BY feed, vehicle ORDER BY event_time DESC, line_id DESC) = 1
