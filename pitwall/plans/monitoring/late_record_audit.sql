WITH lags AS (
    SELECT *, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time) AS lag_us
    FROM ${arrivals}
    WHERE session_key IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY source_table, session_key ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT source_table, session_key, count(*) AS records, count(*) FILTER (event_time IS NULL) AS undated,
    count(*) FILTER (lag_us > 0) AS out_of_order, count(*) FILTER (lag_us > 5000000) AS late,
    greatest(max(lag_us) // 1000, 0) AS max_lag_ms
FROM lags
GROUP BY ALL
