WITH plates AS (
    SELECT src_file, vehicle AS id, value['vehicleNo'] AS plate, count(*) AS n
    FROM records WHERE feed = 'taxi' GROUP BY ALL
)
SELECT src_file, id, count(*) AS n_plates, sum(n)::BIGINT AS n_records,
    first(plate ORDER BY n DESC, plate) AS main_plate, max(n) AS n_main_records
FROM plates GROUP BY ALL HAVING n_plates > 1
