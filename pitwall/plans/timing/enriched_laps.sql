WITH lap AS (
    SELECT DISTINCT ON (session_key, driver_number, lap_number) * FROM ${laps_asof_position}
    WHERE position IS NOT NULL AND lap_number IS NOT NULL
    ORDER BY ingest_seq DESC
),
driver AS (SELECT DISTINCT ON (session_key, driver_number) * FROM drivers ORDER BY ingest_seq DESC)
SELECT session_key, date_start, driver_number, lap_duration, lap_number, st_speed, position,
    name_acronym, team_name, team_colour
FROM lap LEFT JOIN driver USING (session_key, driver_number)
