SELECT line_id, src_file, file_day, value['id'] AS id, event_time,
    number['lon'] AS lon, number['lat'] AS lat, number['speed'] AS speed,
    number['dir'] AS dir, number['alt'] AS alt,
    value['status'] AS status, value['vehicleType'] AS vehicle_type, value['carry'] AS carry,
    value['vehicleNo'] AS vehicle_no, is_fix
FROM records WHERE feed = 'taxi'
