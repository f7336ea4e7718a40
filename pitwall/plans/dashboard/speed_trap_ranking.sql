WITH cars AS (
    SELECT session_key, driver_number, count(*) AS readings, max(st_speed) AS top_speed, avg(st_speed) AS mean_speed,
        first(lap_number ORDER BY st_speed DESC, lap_number) AS top_lap_number
    FROM stored_laps
    WHERE st_speed > 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY session_key ORDER BY top_speed DESC)::INT AS speed_rank,
    max(top_speed) OVER (PARTITION BY session_key) - top_speed AS deficit
FROM cars
