SELECT line_id, src_file, vehicle AS old_id, coalesce(entry.new_id, vehicle) AS new_id,
    entry.new_id IS NOT NULL AS mapped,
    if(mapped,
        to_json(map_concat(value, MAP {'id': entry.new_id, 'vehicleNo': entry.new_id}))::VARCHAR,
        standard_line) AS out_line
FROM records LEFT JOIN current_entries entry ON entry.feed = 'taxi' AND entry.old_id = vehicle
WHERE records.feed = 'taxi'
