SELECT session_key, driver_number, lap_number, position, row_number() OVER road::INT AS road_order,
    (epoch_us(date_start) - epoch_us(min(date_start) OVER road)) // 1000 AS gap_to_leader_ms,
    lag(driver_number) OVER road AS car_ahead,
    (epoch_us(date_start) - epoch_us(lag(date_start) OVER road)) // 1000 AS interval_ms
FROM stored_laps
WHERE date_start IS NOT NULL
WINDOW road AS (PARTITION BY session_key, lap_number ORDER BY date_start, driver_number)
