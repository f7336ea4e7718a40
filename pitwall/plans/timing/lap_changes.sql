WITH compared AS (
    SELECT *, row_number() OVER lap = 1 AS is_first,
        concat_ws(
            ',',
            CASE WHEN date_start IS DISTINCT FROM lag(date_start) OVER lap THEN 'date_start' END,
            CASE WHEN lap_duration IS DISTINCT FROM lag(lap_duration) OVER lap THEN 'lap_duration' END,
            CASE WHEN st_speed IS DISTINCT FROM lag(st_speed) OVER lap THEN 'st_speed' END
        ) AS differing
    FROM laps
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
    WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number ORDER BY ingest_seq)
)
SELECT ingest_seq, session_key, date_start, driver_number, lap_duration, lap_number, st_speed,
    row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY ingest_seq)::INT AS version,
    if(is_first, NULL, differing) AS changed_fields
FROM compared
WHERE is_first OR differing <> ''
