WITH outputs AS (
    SELECT 'position_latest' AS output_name, session_key, date, position FROM ${position_changelog_job}
    UNION ALL
    SELECT 'driver_laps', session_key, date_start, position FROM ${lap_enrichment_job}
    UNION ALL
    SELECT 'race_control', session_key, date, NULL FROM ${accepted_messages}
)
SELECT output_name, session_key, count(*) AS row_count, max(date) AS latest_time, sum(position)::BIGINT AS position_sum
FROM outputs
GROUP BY ALL
