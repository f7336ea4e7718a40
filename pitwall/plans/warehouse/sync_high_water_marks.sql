WITH served AS (SELECT DISTINCT table_name, session_key, id, true AS is_served FROM ${served_rows}),
cursors AS (SELECT table_name, session_key, max(id) AS cursor_id FROM served GROUP BY ALL),
kept AS (SELECT * FROM ${stored_rows} LEFT JOIN served USING (table_name, session_key, id))
SELECT table_name, session_key, max(id) AS stored_max_id, cursor_id, count(id) AS stored_rows,
    count(id) FILTER (cursor_id IS NULL OR id > cursor_id) AS pending_rows,
    count(id) FILTER (id <= cursor_id AND is_served IS NULL) AS skipped_rows
FROM kept FULL JOIN cursors USING (table_name, session_key)
WHERE session_key IS NOT NULL
GROUP BY table_name, session_key, cursor_id
