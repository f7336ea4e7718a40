SELECT session_key, driver_number, ingest_seq, date, position, count(*) OVER car AS reports
FROM positions
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
WINDOW car AS (PARTITION BY session_key, driver_number)
QUALIFY row_number() OVER (car ORDER BY date DESC, ingest_seq DESC) = 1
