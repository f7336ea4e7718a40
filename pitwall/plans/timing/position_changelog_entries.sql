WITH accepted AS (
    SELECT * FROM positions
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY session_key, driver_number ORDER BY ingest_seq)
)
SELECT ingest_seq, session_key, driver_number, date, position,
    if(row_number() OVER car = 1, 'insert', 'update') AS change_kind,
    lag(date) OVER car AS replaced_date, lag(position) OVER car AS replaced_position
FROM accepted
WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY ingest_seq)
