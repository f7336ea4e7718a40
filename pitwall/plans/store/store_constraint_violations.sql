SELECT 'laps' AS source_table, ingest_seq, column_name, 'not_null' AS rule, NULL::INT AS text_length
FROM (
    SELECT ingest_seq, session_key, driver_number::BIGINT AS driver_number, lap_number::BIGINT AS lap_number FROM laps
)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (session_key, driver_number, lap_number))
WHERE content IS NULL
UNION ALL
SELECT 'race_control', ingest_seq, 'session_key', 'not_null', NULL FROM race_control WHERE session_key IS NULL
UNION ALL
SELECT 'race_control', ingest_seq, column_name, 'too_long', length(content)::INT
FROM race_control UNPIVOT (content FOR column_name IN (category, flag))
WHERE length(content) > 50
UNION ALL
SELECT 'drivers', ingest_seq, column_name, 'too_long', length(content)::INT
FROM drivers UNPIVOT (content FOR column_name IN (name_acronym, team_name, team_colour))
WHERE length(content) > 255
