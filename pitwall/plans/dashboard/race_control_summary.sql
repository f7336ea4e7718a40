SELECT session_key, category, flag, count(*) AS stored_rows, count(DISTINCT (date, message)) AS distinct_messages,
    min(date) AS first_date, max(date) AS last_date,
    first(message ORDER BY date DESC NULLS LAST, id DESC) AS latest_message
FROM stored_control
GROUP BY ALL
