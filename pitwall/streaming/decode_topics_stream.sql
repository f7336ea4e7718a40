SELECT ingest_seq, topic, session_key,
    if(topic <> 'race_control', driver_number, NULL) AS driver_number,
    if(topic <> 'drivers', event_time, NULL) AS event_time,
    if(topic = 'laps', lap_duration, NULL) AS lap_duration,
    if(topic = 'laps', lap_number, NULL) AS lap_number,
    if(topic = 'laps', st_speed, NULL) AS st_speed,
    if(topic = 'position', position, NULL) AS position,
    if(topic = 'drivers', name_acronym, NULL) AS name_acronym,
    if(topic = 'drivers', team_name, NULL) AS team_name,
    if(topic = 'drivers', team_colour, NULL) AS team_colour,
    if(topic = 'race_control', category, NULL) AS category,
    if(topic = 'race_control', flag, NULL) AS flag,
    if(topic = 'race_control', message, NULL) AS message
FROM ${decoded_topics}
WHERE is_readable AND topic IN ('laps', 'position', 'drivers', 'race_control')
