-- The stored laps that have a usable time.
SELECT *, try_cast(round(lap_duration * 1000) AS BIGINT) AS duration_ms
FROM stored_laps
WHERE isfinite(lap_duration) AND lap_duration > 0
