SELECT session_key, driver_number, ingest_seq, event_time AS date, position,
    count(*) OVER car AS entries, count(*) FILTER (is_deletion) OVER car AS deletions
FROM ${usable_changelog}
WINDOW car AS (PARTITION BY session_key, driver_number)
QUALIFY ingest_seq = max(ingest_seq) OVER car AND NOT is_deletion
