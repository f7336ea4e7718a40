SELECT laps.ingest_seq AS lap_seq, drivers.ingest_seq AS driver_seq,
    session_key, date_start, driver_number, lap_duration, lap_number, st_speed, name_acronym, team_name, team_colour,
    drivers.arrived_at > laps.arrived_at AS driver_came_later
FROM laps LEFT JOIN drivers USING (session_key, driver_number)
