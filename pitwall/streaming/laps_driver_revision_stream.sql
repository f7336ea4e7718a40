WITH driver AS (SELECT DISTINCT ON (session_key, driver_number) * FROM drivers ORDER BY ingest_seq DESC)
SELECT session_key, date_start, driver_number, lap_duration, lap_number, st_speed, lap.ingest_seq AS lap_seq,
    name_acronym, team_name, team_colour, driver.ingest_seq AS driver_seq
FROM ${last_lap_records} AS lap LEFT JOIN driver USING (session_key, driver_number)
