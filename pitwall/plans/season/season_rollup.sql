WITH named AS (
    SELECT *, coalesce(lower(trim(team_name, ' ')), '') AS team, coalesce(lower(trim(name_acronym, ' ')), '') AS driver
    FROM stored_laps
)
SELECT CASE WHEN team IS NULL THEN 'all' WHEN driver IS NULL THEN 'team' ELSE 'driver' END AS level, team, driver,
    count(*) AS laps, count(*) FILTER (position = 1) AS laps_led, count(DISTINCT session_key) AS sessions,
    max(st_speed) AS top_speed, sum(lap_duration) FILTER (isfinite(lap_duration) AND lap_duration > 0) AS track_seconds
FROM named
GROUP BY ROLLUP (team, driver)
HAVING count(*) > 0
