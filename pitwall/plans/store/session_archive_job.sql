WITH stored AS (
    SELECT 'driver_laps' AS table_name, session_key, id, date_start AS event_time FROM stored_laps
    UNION ALL
    SELECT 'race_control', session_key, id, date FROM stored_control
),
judged AS (
    SELECT *, CASE
        WHEN session_key IN (SELECT session_key FROM ${current_session} WHERE is_current) THEN 'current'
        WHEN session_key IN (SELECT session_key FROM stored_control WHERE message = 'CHEQUERED FLAG') THEN 'archived'
        ELSE 'open'
    END AS status
    FROM stored
)
SELECT table_name, session_key, status, count(*) FILTER (status <> 'archived') AS store_rows,
    count(*) FILTER (status = 'archived') AS archive_rows, max(id) AS max_id, max(event_time) AS last_time
FROM judged
GROUP BY ALL
