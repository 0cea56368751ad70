SELECT vehicle AS id, value['vehicleNo'] AS vehicle_no, event_time, event_time::DATE AS event_date,
    line_id, file_day, standard_line AS out_line
FROM records WHERE feed = 'taxi' AND file_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, vehicle_no, event_time ORDER BY file_day DESC, line_id DESC) = 1
