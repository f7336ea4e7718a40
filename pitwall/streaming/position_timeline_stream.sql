SELECT session_key, driver_number, date_trunc('minute', date) AS minute_start,
    last(position ORDER BY date, ingest_seq) AS position,
    min(position) AS best_position, max(position) AS worst_position, count(*) AS reports
FROM positions
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
