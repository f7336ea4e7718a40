WITH records AS MATERIALIZED (
    SELECT * REPLACE (timezone('UTC', clock_time) AS event_time), [snapshot_id, element_index] AS arrival
    FROM ${published_elements}
),
report AS (
    SELECT DISTINCT ON (feed_id, session_key, driver_number, event_time) * FROM records
    WHERE endpoint = 'position' AND event_time IS NOT NULL
    ORDER BY arrival DESC
),
driver AS (
    SELECT DISTINCT ON (feed_id, session_key, driver_number) * FROM records
    WHERE endpoint = 'drivers' AND greatest(length(name_acronym), length(team_name), length(team_colour), 0) <= 255
    ORDER BY arrival DESC
),
lap_table AS (
    SELECT DISTINCT ON (feed_id, session_key, driver_number, lap.lap_number)
        lap.snapshot_id, lap.element_index, feed_id, 'driver_laps' AS table_name, session_key, lap.event_time,
        driver_number, lap.lap_duration, lap.lap_number, lap.st_speed, report.position,
        driver.name_acronym, driver.team_name, driver.team_colour
    FROM (FROM records WHERE endpoint = 'laps' AND event_time IS NOT NULL) AS lap
    ASOF JOIN report USING (feed_id, session_key, driver_number, event_time)
    LEFT JOIN driver USING (feed_id, session_key, driver_number)
    WHERE report.position IS NOT NULL
    ORDER BY lap.arrival DESC
),
message_table AS (
    SELECT snapshot_id, element_index, feed_id, endpoint AS table_name, session_key, event_time, category, flag, message
    FROM records
    WHERE endpoint = 'race_control' AND session_key IS NOT NULL AND greatest(length(category), length(flag), 0) <= 50
)
SELECT * FROM (FROM lap_table UNION ALL BY NAME FROM message_table)
QUALIFY session_key = first(session_key) OVER (
    PARTITION BY feed_id
    ORDER BY table_name = 'race_control' DESC, event_time DESC NULLS FIRST, snapshot_id DESC, element_index DESC
)
