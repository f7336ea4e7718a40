WITH centred AS (SELECT *, median(duration_ms::DOUBLE) OVER (PARTITION BY session_key) AS median_ms FROM ${timed_laps})
SELECT id, session_key, driver_number, lap_number, duration_ms, median_ms,
    median(abs(duration_ms - median_ms)) OVER (PARTITION BY session_key) AS spread_ms,
    if(duration_ms > median_ms, 'slow', 'fast') AS direction
FROM centred
QUALIFY spread_ms > 0 AND abs(duration_ms - median_ms) > 5 * spread_ms
