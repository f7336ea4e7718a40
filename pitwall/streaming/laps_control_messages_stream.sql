SELECT laps.ingest_seq AS lap_seq, race_control.ingest_seq AS message_seq, session_key, driver_number, lap_number,
    category, flag, (epoch_us(date) - epoch_us(date_start)) // 1000 AS offset_ms
FROM laps JOIN race_control USING (session_key)
WHERE isfinite(lap_duration) AND date >= date_start
    AND epoch_us(date) - epoch_us(date_start) < round(lap_duration * 1000) * 1000
