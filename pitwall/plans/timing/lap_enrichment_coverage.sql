WITH judged AS (
    SELECT session_key,
        CASE
            WHEN session_key IS NULL OR driver_number IS NULL OR lap_number IS NULL THEN 'bad_key'
            WHEN date_start IS NULL THEN 'no_start'
            WHEN position_seq IS NULL THEN 'no_report'
            WHEN position IS NULL THEN 'null_position'
            WHEN NOT EXISTS (
                FROM drivers WHERE drivers.session_key = lap.session_key AND drivers.driver_number = lap.driver_number
            ) THEN 'no_driver'
            ELSE 'enriched'
        END AS outcome
    FROM ${laps_asof_position} AS lap
)
SELECT session_key, count(*) AS records,
    count(*) FILTER (outcome = 'bad_key') AS bad_key,
    count(*) FILTER (outcome = 'no_start') AS no_start,
    count(*) FILTER (outcome = 'no_report') AS no_report,
    count(*) FILTER (outcome = 'null_position') AS null_position,
    count(*) FILTER (outcome = 'no_driver') AS no_driver,
    count(*) FILTER (outcome = 'enriched') AS enriched
FROM judged
GROUP BY ALL
