SELECT DISTINCT standard_line AS out_line, vehicle AS vehicle_no, event_time
FROM records WHERE feed = 'bus'
