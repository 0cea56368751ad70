WITH entries AS (
    SELECT map_id, [old_vehicle_no, old_vehicle_id, old_vehicle_code] AS old_identity,
        [new_vehicle_no, new_vehicle_id, new_vehicle_code] AS new_identity
    FROM bus_maps WHERE COLUMNS(*) IS NOT NULL
),
buses AS (
    SELECT *, [vehicle, value['vehicleId'], value['vehicleCode']] AS identity
    FROM records WHERE feed = 'bus'
),
chosen AS (
    SELECT *, coalesce(new_identity, identity) AS image
    FROM buses LEFT JOIN entries ON old_identity[1] = vehicle
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY old_identity = identity DESC, map_id DESC) = 1
)
SELECT line_id, src_file,
    CASE WHEN old_identity = identity THEN 'identity' WHEN map_id IS NOT NULL THEN 'plate'
        ELSE 'none'
    END AS matched,
    image[1] AS new_no, image[2] AS new_id, image[3] AS new_code,
    to_json(map_concat(value, map(['vehicleNo', 'vehicleId', 'vehicleCode'], image)))::VARCHAR
        AS out_line
FROM chosen
