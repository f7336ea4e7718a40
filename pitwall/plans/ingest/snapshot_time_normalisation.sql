SELECT endpoint, time_text AS raw_text, count(*) AS occurrences, clock_time IS NOT NULL AS is_valid,
    published_text, event_time AS utc_time, offset_minutes
FROM ${listed_elements}
WHERE time_text IS NOT NULL
GROUP BY ALL
