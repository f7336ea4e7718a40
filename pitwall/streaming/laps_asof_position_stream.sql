WITH in_time AS (
    SELECT * FROM positions
    QUALIFY date >= max(date) OVER (PARTITION BY session_key, driver_number ORDER BY ingest_seq) - INTERVAL 5 SECOND
)
SELECT laps.ingest_seq, laps.session_key, date_start, laps.driver_number, lap_duration, lap_number, st_speed,
    position, date AS position_date
FROM laps
LEFT JOIN in_time
    ON laps.session_key = in_time.session_key AND laps.driver_number = in_time.driver_number AND date <= date_start
QUALIFY row_number() OVER (PARTITION BY laps.ingest_seq ORDER BY date DESC, in_time.ingest_seq DESC) = 1
