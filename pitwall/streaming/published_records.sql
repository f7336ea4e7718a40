-- The records that the extractor publishes, without their payloads, whose layout is free.
SELECT snapshot_id, element_index, feed_id, endpoint AS topic, session_key,
    if(endpoint <> 'race_control', driver_number, NULL) AS driver_number,
    if(endpoint = 'laps', lap_number, NULL) AS lap_number,
    if(endpoint = 'laps', lap_duration, NULL) AS lap_duration,
    published_text AS time_text
FROM ${published_elements}
UNION ALL
SELECT snapshot_id, -1, feed_id, 'control', session_key, NULL, NULL, NULL, NULL FROM ${new_session_events}
