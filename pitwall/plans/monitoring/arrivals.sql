-- The arrival and event time of every record that can have one.
SELECT 'laps' AS source_table, session_key, ingest_seq, arrived_at, date_start AS event_time FROM laps
UNION ALL
SELECT 'positions', session_key, ingest_seq, arrived_at, date FROM positions
UNION ALL
SELECT 'race_control', session_key, ingest_seq, arrived_at, date FROM race_control
