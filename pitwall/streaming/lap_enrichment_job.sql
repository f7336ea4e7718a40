WITH records AS MATERIALIZED ${decoded_topics},
report AS (
    SELECT DISTINCT ON (session_key, driver_number, event_time) * FROM records
    WHERE topic = 'position' AND event_time IS NOT NULL
    ORDER BY ingest_seq DESC
),
driver AS (
    SELECT DISTINCT ON (session_key, driver_number) * FROM records
    WHERE topic = 'drivers' AND greatest(length(name_acronym), length(team_name), length(team_colour), 0) <= 255
    ORDER BY ingest_seq DESC
)
SELECT DISTINCT ON (session_key, driver_number, lap.lap_number)
    session_key, lap.event_time AS date_start, driver_number, lap.lap_duration, lap.lap_number, lap.st_speed,
    report.position, driver.name_acronym, driver.team_name, driver.team_colour
FROM (FROM records WHERE topic = 'laps' AND lap_number IS NOT NULL AND event_time IS NOT NULL) AS lap
ASOF JOIN report USING (session_key, driver_number, event_time)
LEFT JOIN driver USING (session_key, driver_number)
WHERE report.position IS NOT NULL
ORDER BY lap.ingest_seq DESC
