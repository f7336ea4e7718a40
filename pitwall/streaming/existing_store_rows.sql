-- The exported store after the topics have been streamed into it, without the ids, whose new values are free.
WITH incoming AS (FROM ${lap_enrichment_job}),
all_laps AS (
    SELECT id, incoming.* FROM incoming LEFT JOIN stored_laps USING (session_key, driver_number, lap_number)
    UNION ALL BY NAME
    SELECT * FROM stored_laps ANTI JOIN incoming USING (session_key, driver_number, lap_number)
),
all_messages AS (FROM stored_control UNION ALL BY NAME FROM ${accepted_messages})
SELECT table_name, id AS previous_id, session_key, coalesce(date_start, date)::TIMESTAMP AS event_time, driver_number,
    lap_duration, lap_number, st_speed, position, name_acronym, team_name, team_colour, category, flag, message
FROM (
    SELECT 'driver_laps' AS table_name, * FROM all_laps
    UNION ALL BY NAME
    SELECT 'race_control' AS table_name, * FROM all_messages
)
