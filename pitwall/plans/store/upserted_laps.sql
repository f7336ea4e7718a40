-- The lap table after the upsert, without the new ids, whose values are free.
WITH incoming AS (
    SELECT lap.* EXCLUDE (name_acronym, team_name, team_colour),
        driver.name_acronym, driver.team_name, driver.team_colour
    FROM ${enriched_laps} AS lap LEFT JOIN ${storable_drivers} AS driver USING (session_key, driver_number)
),
changed AS (FROM incoming EXCEPT SELECT * EXCLUDE (id) FROM stored_laps)
SELECT id AS previous_id, changed.*, if(id IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN stored_laps USING (session_key, driver_number, lap_number)
UNION ALL
SELECT *, 'unchanged' FROM stored_laps ANTI JOIN changed USING (session_key, driver_number, lap_number)
