WITH RECURSIVE walks AS (
    SELECT feed, old_id, [old_id] AS passed, new_id AS reached FROM current_entries
    UNION ALL
    SELECT walks.feed, walks.old_id, passed || [reached], entry.new_id
    FROM walks JOIN current_entries entry ON entry.feed = walks.feed AND entry.old_id = reached
    WHERE NOT list_contains(passed, reached)
),
whole_walks AS (
    SELECT *, passed[list_position(passed, reached):] AS ring FROM walks
    QUALIFY row_number() OVER (PARTITION BY feed, old_id ORDER BY len(passed) DESC) = 1
)
SELECT feed, old_id, if(ring IS NULL, reached, NULL) AS final_id,
    if(ring IS NULL, len(passed), NULL) AS n_moves,
    list_min(ring) AS ring_id, len(ring) AS ring_size
FROM whole_walks
