WITH chasing AS (
    SELECT *, lap_number - row_number() OVER duel AS run
    FROM ${race_trace}
    WHERE interval_ms <= 1000
    WINDOW duel AS (PARTITION BY session_key, driver_number, car_ahead ORDER BY lap_number)
)
SELECT session_key, driver_number, car_ahead, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
    count(*) AS laps, min(interval_ms) AS closest_ms
FROM chasing
GROUP BY session_key, driver_number, car_ahead, run
HAVING count(*) >= 3
