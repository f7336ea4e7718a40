SELECT ingest_seq, session_key, driver_number, position, date AS valid_from, lead(date) OVER onward AS valid_to,
    row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date DESC, ingest_seq DESC) AS recency_rank,
    row_number() OVER onward = 1 OR position IS DISTINCT FROM lag(position) OVER onward AS position_changed
FROM positions
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
WINDOW onward AS (PARTITION BY session_key, driver_number ORDER BY date, ingest_seq)
