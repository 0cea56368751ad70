SELECT line_id, src_file, file_day, vehicle AS vehicle_no,
    value['vehicleId'] AS vehicle_id, value['vehicleCode'] AS vehicle_code, event_time,
    value['routeName'] AS route_name, value['is_link_up'] AS is_link_up,
    value['lastPosition'] AS last_position, value['currentStop'] AS current_stop,
    number['lon'] AS lon, number['lat'] AS lat, number['speed'] AS speed, is_fix
FROM records WHERE feed = 'bus'
