WITH best AS (SELECT DISTINCT ON (session_key, driver_number) * FROM ${timed_laps} ORDER BY lap_duration, lap_number)
SELECT session_key, driver_number, lap_number, lap_duration, name_acronym, team_name,
    rank() OVER (PARTITION BY session_key ORDER BY lap_duration)::INT AS pace_rank,
    lap_duration - min(lap_duration) OVER (PARTITION BY session_key) AS gap_seconds
FROM best
