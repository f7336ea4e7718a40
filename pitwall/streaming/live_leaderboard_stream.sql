WITH times AS (
    SELECT session_key, driver_number, count(*) AS timed_laps, max(lap_number) AS last_lap_number,
        arg_max(lap_duration, lap_number) AS last_lap_duration, min(lap_duration) AS best_lap_duration
    FROM ${last_lap_records}
    WHERE isfinite(lap_duration) AND lap_duration > 0
    GROUP BY ALL
),
driver AS (SELECT DISTINCT ON (session_key, driver_number) * FROM drivers ORDER BY ingest_seq DESC)
SELECT session_key, driver_number, position, date AS position_date, coalesce(timed_laps, 0) AS timed_laps,
    last_lap_number, last_lap_duration, best_lap_duration, name_acronym, team_name
FROM ${position_latest}
LEFT JOIN times USING (session_key, driver_number)
LEFT JOIN driver USING (session_key, driver_number)
