WITH spaced AS (
    SELECT *,
        epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY session_key, driver_number ORDER BY date)) AS gap_us
    FROM positions
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap_us > 60000000) OVER (PARTITION BY session_key, driver_number ORDER BY date) AS stretch
    FROM spaced
)
SELECT session_key, driver_number, min(date) AS first_date, max(date) AS last_date, count(*) AS reports,
    max(gap_us // 1000) FILTER (gap_us > 60000000) AS silence_before_ms
FROM numbered
GROUP BY session_key, driver_number, stretch
