WITH RECURSIVE identities AS (
    SELECT identity, min(line_id) AS node FROM reports WHERE feed = 'bus' GROUP BY ALL
),
held AS (
    SELECT node, unnest(identity) AS text, unnest([1, 2, 3]) AS field FROM identities
),
links AS (
    SELECT a.node, b.node AS other FROM held a JOIN held b USING (field, text) WHERE text != ''
),
reachable AS (
    SELECT node, node AS other FROM identities
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON links.node = reachable.other
)
SELECT identity[1] AS vehicle_no, identity[2] AS vehicle_id, identity[3] AS vehicle_code, group_id,
    count(*) OVER (PARTITION BY group_id) AS n_identities,
    count(DISTINCT nullif(identity[1], '')) OVER (PARTITION BY group_id) AS n_plates
FROM identities JOIN (SELECT node, min(other) AS group_id FROM reachable GROUP BY ALL) USING (node)
