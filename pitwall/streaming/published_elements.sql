-- The snapshot elements that the extractor publishes.
WITH new_elements AS (
    SELECT element.*, epoch, (element.session_key, published_text, lap_duration, st_speed) AS lap_values
    FROM ${listed_elements} AS element JOIN ${poll_cursors} AS poll USING (snapshot_id)
    WHERE element_index >= cursor_before
)
SELECT * FROM new_elements
QUALIFY endpoint <> 'laps' OR (
    session_key IS NOT NULL AND published_text IS NOT NULL AND driver_number IS NOT NULL
    AND lap_duration IS NOT NULL AND lap_number IS NOT NULL AND st_speed IS NOT NULL
    AND lap_values IS DISTINCT FROM lag(lap_values) OVER (
        PARTITION BY feed_id, epoch, endpoint, driver_number, lap_number ORDER BY snapshot_id, element_index
    )
)
