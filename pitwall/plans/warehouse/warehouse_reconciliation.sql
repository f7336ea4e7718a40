WITH served AS ${served_rows},
kept AS ${stored_rows},
ids AS (
    SELECT table_name, id, coalesce(min(kept.session_key), min(served.session_key)) AS session_key,
        count(kept.id) > 0 AS is_stored, count(served.id) AS served_copies,
        count(*) FILTER (kept.id = served.id AND kept IS DISTINCT FROM served) AS stale_copies
    FROM kept FULL JOIN served USING (table_name, id)
    GROUP BY table_name, id
)
SELECT table_name, id, session_key,
    CASE
        WHEN served_copies = 0 THEN 'missing'
        WHEN NOT is_stored THEN 'orphan'
        WHEN stale_copies > 0 THEN 'stale'
        WHEN served_copies > 1 THEN 'doubled'
    END AS status,
    served_copies, stale_copies
FROM ids
WHERE status IS NOT NULL AND (served_copies > 0 OR session_key IN (SELECT session_key FROM served))
