WITH cars AS (
    SELECT *, count(*) OVER car AS laps, first(position) OVER (car ORDER BY lap_number) AS start_position,
        min(position) OVER car AS best_position
    FROM stored_laps
    WINDOW car AS (PARTITION BY session_key, driver_number)
    QUALIFY lap_number = max(lap_number) OVER car
)
SELECT session_key, driver_number,
    row_number() OVER (PARTITION BY session_key ORDER BY lap_number DESC, position, driver_number)::INT AS standing,
    laps, lap_number AS last_lap_number, position, start_position, best_position,
    start_position - position AS places_gained, name_acronym, team_name, team_colour
FROM cars
