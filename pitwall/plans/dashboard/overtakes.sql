WITH moves AS (
    SELECT *, lag(position) OVER car AS from_position
    FROM stored_laps
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
    QUALIFY lag(lap_number) OVER car = lap_number::BIGINT - 1
)
SELECT session_key, lap_number, faster.driver_number AS passing_driver, slower.driver_number AS passed_driver,
    faster.from_position, faster.position AS to_position, faster.date_start
FROM moves AS faster JOIN moves AS slower USING (session_key, lap_number)
WHERE faster.from_position > slower.from_position AND faster.position < slower.position
