SELECT id, session_key, driver_number, lap_number, driver.name_acronym, driver.team_name, driver.team_colour,
    lap.team_name AS previous_team_name
FROM stored_laps AS lap JOIN ${storable_drivers} AS driver USING (session_key, driver_number)
WHERE (lap.name_acronym, lap.team_name, lap.team_colour)
    IS DISTINCT FROM (driver.name_acronym, driver.team_name, driver.team_colour)
