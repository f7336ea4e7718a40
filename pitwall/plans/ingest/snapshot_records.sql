SELECT snapshot_id, element_index, feed_id, endpoint, session_key,
    if(endpoint <> 'race_control', driver_number, NULL) AS driver_number,
    time_text,
    if(endpoint = 'laps', lap_duration, NULL) AS lap_duration,
    if(endpoint = 'laps', lap_number, NULL) AS lap_number,
    if(endpoint = 'laps', st_speed, NULL) AS st_speed,
    if(endpoint = 'position', position, NULL) AS position,
    if(endpoint = 'drivers', name_acronym, NULL) AS name_acronym,
    if(endpoint = 'drivers', team_name, NULL) AS team_name,
    if(endpoint = 'drivers', team_colour, NULL) AS team_colour,
    if(endpoint = 'race_control', category, NULL) AS category,
    if(endpoint = 'race_control', flag, NULL) AS flag,
    if(endpoint = 'race_control', message, NULL) AS message
FROM ${listed_elements}
