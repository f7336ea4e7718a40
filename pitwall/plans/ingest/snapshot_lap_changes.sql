WITH listings AS (
    SELECT snapshot_id, feed_id,
        session_key, event_time AS date_start, driver_number, lap_duration, lap_number, st_speed
    FROM ${listed_elements}
    WHERE endpoint = 'laps'
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, session_key, driver_number, lap_number ORDER BY element_index DESC
    ) = 1
),
changes AS (
    SELECT * FROM listings
    QUALIFY (date_start, lap_duration, st_speed) IS DISTINCT FROM lag((date_start, lap_duration, st_speed)) OVER (
        PARTITION BY feed_id, session_key, driver_number, lap_number ORDER BY snapshot_id
    )
)
SELECT * FROM changes WHERE COLUMNS(*) IS NOT NULL
