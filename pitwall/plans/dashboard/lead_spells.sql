WITH led AS (
    SELECT *, lap_number - row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS run
    FROM stored_laps
    WHERE position = 1
)
SELECT session_key, driver_number, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps
FROM led
GROUP BY session_key, driver_number, run
