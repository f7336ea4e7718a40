WITH spaced AS (
    SELECT *, lag(lap_number::BIGINT) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS earlier
    FROM stored_laps
),
lost AS (
    SELECT session_key, driver_number, lap_number FROM laps
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
    EXCEPT
    SELECT session_key, driver_number, lap_number FROM stored_laps
),
pieces AS (
    SELECT session_key, driver_number, earlier + 1 AS low, lap_number::BIGINT - 1 AS high FROM spaced WHERE low <= high
    UNION
    SELECT session_key, driver_number, lap_number, lap_number FROM lost
),
marked AS (
    SELECT *, coalesce(low > 1 + max(high) OVER (
        PARTITION BY session_key, driver_number ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM pieces
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY session_key, driver_number ORDER BY low, high) AS gap FROM marked
)
SELECT session_key, driver_number, min(low)::INT AS first_missing, max(high)::INT AS last_missing,
    max(high) - min(low) + 1 AS missing_laps
FROM numbered
GROUP BY session_key, driver_number, gap
