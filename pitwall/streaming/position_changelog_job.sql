SELECT DISTINCT ON (session_key, driver_number) session_key, driver_number, event_time AS date, position
FROM ${decoded_topics}
WHERE topic = 'position' AND session_key IS NOT NULL AND driver_number IS NOT NULL AND event_time IS NOT NULL
ORDER BY event_time DESC, ingest_seq DESC
