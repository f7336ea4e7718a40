WITH judged AS (
    SELECT ingest_seq, session_key, date_start, driver_number, lap_duration, lap_number, st_speed,
        concat_ws(
            ',',
            CASE WHEN session_key IS NULL THEN 'session_key' END,
            CASE WHEN date_start IS NULL THEN 'date_start' END,
            CASE WHEN driver_number IS NULL THEN 'driver_number' END,
            CASE WHEN lap_duration IS NULL THEN 'lap_duration' END,
            CASE WHEN lap_number IS NULL THEN 'lap_number' END,
            CASE WHEN st_speed IS NULL THEN 'st_speed' END
        ) AS missing_fields
    FROM laps
)
SELECT * EXCLUDE (missing_fields), missing_fields = '' AS is_complete, missing_fields FROM judged
