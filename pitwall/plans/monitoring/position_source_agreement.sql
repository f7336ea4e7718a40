SELECT topic.session_key, count(*) AS records,
    count(*) FILTER (topic.position = changelog.position) AS agreeing,
    count(*) FILTER (topic.position <> changelog.position) AS differing,
    count(topic.position) FILTER (changelog.position IS NULL) AS only_topic,
    count(changelog.position) FILTER (topic.position IS NULL) AS only_changelog,
    count(*) FILTER (coalesce(topic.position, changelog.position) IS NULL) AS neither
FROM ${laps_asof_position} AS topic JOIN ${laps_asof_changelog} AS changelog USING (ingest_seq)
WHERE topic.session_key IS NOT NULL AND topic.driver_number IS NOT NULL AND topic.date_start IS NOT NULL
GROUP BY ALL
