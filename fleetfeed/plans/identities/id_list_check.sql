WITH fleet AS (
    SELECT feed, vehicle AS old_id, count(*) AS n FROM reports WHERE feed != 'bus' GROUP BY ALL
)
SELECT feed, 'unlisted' AS problem, old_id AS id, n
FROM fleet ANTI JOIN current_entries USING (feed, old_id)
UNION ALL
SELECT feed, 'unused', old_id, count(*)
FROM usable_rows ANTI JOIN fleet USING (feed, old_id) GROUP BY ALL
UNION ALL
SELECT feed, 'merged', coalesce(new_id, old_id), count(*)
FROM fleet LEFT JOIN current_entries USING (feed, old_id) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT feed, 'contradicted', old_id, count(DISTINCT new_id)
FROM usable_rows GROUP BY ALL HAVING count(DISTINCT new_id) > 1
