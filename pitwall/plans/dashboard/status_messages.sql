-- The messages that set a session's track status, one per instant.
SELECT DISTINCT ON (session_key, date) session_key, date, replace(upper(trim(flag, ' ')), 'CLEAR', 'GREEN') AS status
FROM stored_control
WHERE date IS NOT NULL AND upper(trim(flag, ' ')) IN ('GREEN', 'CLEAR', 'YELLOW', 'SC', 'RED', 'CHEQUERED')
ORDER BY id DESC
