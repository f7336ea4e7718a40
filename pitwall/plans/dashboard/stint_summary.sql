WITH compared AS (
    SELECT *, median(lap_duration) OVER (PARTITION BY session_key, lap_number) AS usual,
        lap_duration > 1.125 * usual AS is_stop
    FROM ${timed_laps}
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (is_stop) OVER car - is_stop::INT AS stint
    FROM compared
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
)
SELECT session_key, driver_number, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
    avg(lap_duration) FILTER (NOT is_stop) AS mean_duration,
    max(lap_duration - usual) FILTER (is_stop) AS stop_loss_seconds
FROM numbered
GROUP BY ALL
