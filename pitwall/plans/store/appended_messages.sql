-- The message table after the append, without the ids, whose new values are free.
SELECT 'stored' AS origin, id AS origin_id, session_key, date, category, flag, message FROM stored_control
UNION ALL
SELECT 'appended', ingest_seq, session_key, date, category, flag, message
FROM race_control
WHERE session_key IS NOT NULL AND greatest(length(category), length(flag), 0) <= 50
