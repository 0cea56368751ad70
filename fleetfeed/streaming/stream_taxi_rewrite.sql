WITH moved AS (
    SELECT line_id, value, file_day + 184 AS target_date, coalesce(entry.new_id, vehicle) AS new_id,
        if(event_time::DATE = file_day, target_date, target_date - 1) || value['time'][11:]
            AS new_time
    FROM records LEFT JOIN current_entries entry ON entry.feed = 'taxi' AND entry.old_id = vehicle
    WHERE records.feed = 'taxi' AND file_day IS NOT NULL
)
SELECT line_id, target_date, new_id, new_time,
    to_json(map_concat(value, MAP {'id': new_id, 'vehicleNo': new_id, 'time': new_time}))::VARCHAR
        AS out_line,
    true AS synthetic
FROM moved
