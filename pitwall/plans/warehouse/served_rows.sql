-- Both warehouse tables side by side.
SELECT 'driver_laps' AS table_name, id, session_key, date_start AS event_time, driver_number::BIGINT AS driver_number,
    lap_duration, lap_number::BIGINT AS lap_number, st_speed::BIGINT AS st_speed, position::BIGINT AS position,
    name_acronym, team_name, team_colour
FROM served_laps
UNION ALL BY NAME
SELECT 'race_control' AS table_name, id, session_key, date AS event_time, category, flag, message FROM served_control
