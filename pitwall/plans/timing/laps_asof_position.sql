SELECT laps.ingest_seq, laps.session_key, date_start, laps.driver_number, lap_duration, lap_number, st_speed,
    position, date AS position_date, positions.ingest_seq AS position_seq
FROM laps
LEFT JOIN positions
    ON laps.session_key = positions.session_key AND laps.driver_number = positions.driver_number AND date <= date_start
QUALIFY row_number() OVER (PARTITION BY laps.ingest_seq ORDER BY date DESC, positions.ingest_seq DESC) = 1
