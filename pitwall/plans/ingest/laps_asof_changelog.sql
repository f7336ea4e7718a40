WITH entry AS (SELECT *, if(is_deletion, arrived_at, event_time) AS effective_at FROM ${usable_changelog})
SELECT laps.ingest_seq, laps.session_key, laps.driver_number, lap_number, date_start,
    CASE WHEN effective_at IS NULL THEN 'none' WHEN is_deletion THEN 'deleted' ELSE 'found' END AS match_state,
    effective_at, position
FROM laps
LEFT JOIN entry
    ON laps.session_key = entry.session_key AND laps.driver_number = entry.driver_number AND effective_at <= date_start
QUALIFY row_number() OVER (PARTITION BY laps.ingest_seq ORDER BY effective_at DESC, entry.ingest_seq DESC) = 1
