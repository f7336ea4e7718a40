(
    SELECT 'stored_control' AS source_table, session_key, id, date AS event_time, true AS is_current
    FROM stored_control ORDER BY date DESC NULLS FIRST, id DESC LIMIT 1
)
UNION ALL
(
    SELECT 'stored_laps', session_key, id, date_start, NOT EXISTS (FROM stored_control)
    FROM stored_laps ORDER BY date_start DESC NULLS FIRST, id DESC LIMIT 1
)
