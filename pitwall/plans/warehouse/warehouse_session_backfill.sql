WITH served AS (
    SELECT table_name, session_key, count(*) AS size, max(id) AS max_id, list(entry ORDER BY id) AS content
    FROM ${served_rows} AS entry GROUP BY ALL
),
kept AS (
    SELECT table_name, session_key, count(*) AS size, max(id) AS max_id, list(entry ORDER BY id) AS content
    FROM ${stored_rows} AS entry GROUP BY ALL
)
SELECT table_name, session_key,
    CASE
        WHEN served.size IS NULL THEN 'created'
        WHEN kept.size IS NULL OR kept.content IS NOT DISTINCT FROM served.content THEN 'kept'
        ELSE 'replaced'
    END AS action,
    coalesce(served.size, 0) AS rows_before,
    coalesce(kept.size, served.size) AS rows_after,
    coalesce(kept.max_id, served.max_id) AS max_id_after
FROM kept FULL JOIN served USING (table_name, session_key)
WHERE session_key IS NOT NULL
