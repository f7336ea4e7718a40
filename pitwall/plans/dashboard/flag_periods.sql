WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY session_key ORDER BY date) AS opens
    FROM ${status_messages}
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_key ORDER BY date) AS run FROM marked)
SELECT session_key, min(date) AS started_at, status,
    lead(min(date)) OVER (PARTITION BY session_key ORDER BY run) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms, count(*) AS messages
FROM numbered
GROUP BY session_key, run, status
