WITH marked AS (
    SELECT *, min(date) FILTER (message = 'CHEQUERED FLAG') OVER (PARTITION BY session_key) AS ended_at
    FROM race_control
)
SELECT session_key, count(*) FILTER (message = 'CHEQUERED FLAG') > 0 AS ended, ended_at,
    min(date) AS first_date, max(date) AS last_date, count(*) AS messages,
    count(*) FILTER (date > ended_at) AS messages_after_end
FROM marked
WHERE session_key IS NOT NULL
GROUP BY session_key, ended_at
