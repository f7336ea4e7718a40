-- The last record of each lap.
SELECT DISTINCT ON (session_key, driver_number, lap_number) *
FROM laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
ORDER BY ingest_seq DESC
