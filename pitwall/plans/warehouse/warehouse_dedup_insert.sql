WITH served AS ${served_rows}
SELECT table_name, id, session_key, event_time,
    EXISTS (
        FROM served AS later
        WHERE later.table_name = kept.table_name AND later.session_key = kept.session_key AND later.id > kept.id
    ) AS below_cursor
FROM ${stored_rows} AS kept ANTI JOIN served USING (table_name, id)
WHERE session_key IN (SELECT session_key FROM served)
