SELECT session_key, driver_number, lap_number, lap_duration,
    lap_duration - max(lap_duration) OVER (car RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS delta_seconds,
    avg(lap_duration) OVER (car RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_mean,
    coalesce(lap_duration < min(lap_duration) OVER (car ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS personal_best,
    coalesce(lap_duration < min(lap_duration) OVER (whole ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS session_best
FROM ${timed_laps}
WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number::BIGINT),
    whole AS (PARTITION BY session_key ORDER BY id)
