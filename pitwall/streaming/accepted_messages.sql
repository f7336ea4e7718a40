-- The message table that the processor builds, without the ids, whose values are free.
SELECT ingest_seq, session_key, event_time AS date, category, flag, message
FROM ${decoded_topics}
WHERE topic = 'race_control' AND session_key IS NOT NULL AND greatest(length(category), length(flag), 0) <= 50
