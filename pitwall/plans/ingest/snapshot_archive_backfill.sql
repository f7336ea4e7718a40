WITH elements AS MATERIALIZED ${listed_elements},
lap AS (
    SELECT * FROM elements
    WHERE endpoint = 'laps' AND COLUMNS(['event_time', 'lap_duration', 'lap_number', 'st_speed']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number, lap_number ORDER BY snapshot_id DESC, element_index DESC
    ) = 1
),
report AS (
    SELECT DISTINCT ON (session_key, driver_number, event_time) * FROM elements
    WHERE endpoint = 'position' AND event_time IS NOT NULL
    ORDER BY snapshot_id DESC, element_index DESC
),
driver AS (
    SELECT DISTINCT ON (session_key, driver_number) * FROM elements
    WHERE endpoint = 'drivers'
    ORDER BY snapshot_id DESC, element_index DESC
)
SELECT session_key, lap.event_time AS date_start, driver_number, lap.lap_duration, lap.lap_number, lap.st_speed,
    report.position, driver.name_acronym, driver.team_name, driver.team_colour
FROM lap
ASOF JOIN report USING (session_key, driver_number, event_time)
LEFT JOIN driver USING (session_key, driver_number)
WHERE report.position IS NOT NULL
