WITH used AS (
    SELECT *, lap_number::DOUBLE - min(lap_number) OVER car AS lap
    FROM ${timed_laps}
    WINDOW car AS (PARTITION BY session_key, driver_number)
    QUALIFY duration_ms * 100 <= 107 * min(duration_ms) OVER car
)
SELECT session_key, driver_number, count(*) AS laps_used,
    if(abs(regr_slope(lap_duration, lap)) < 1e-10, 0, regr_slope(lap_duration, lap)) AS seconds_per_lap,
    regr_intercept(lap_duration, lap) + regr_slope(lap_duration, lap) * min(lap) AS fitted_first,
    regr_intercept(lap_duration, lap) + regr_slope(lap_duration, lap) * max(lap) AS fitted_last
FROM used
GROUP BY ALL
HAVING count(*) >= 3
