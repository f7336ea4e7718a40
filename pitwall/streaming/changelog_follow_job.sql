SELECT output_name, ingest_seq, session_key, driver_number, coalesce(date, date_start) AS event_time, position,
    entries, deletions, lap_number, match_state, effective_at
FROM (
    SELECT 'current' AS output_name, * FROM ${changelog_current_state}
    UNION ALL BY NAME
    SELECT 'lap' AS output_name, * FROM ${laps_asof_changelog}
)
