WITH elements AS (
    SELECT element.feed_id, element.session_key, driver_number, lap_number, lap_duration, st_speed, time_text,
        snapshot_id, element_index, cursor_before
    FROM ${listed_elements} AS element JOIN ${poll_cursors} AS poll USING (snapshot_id)
    WHERE element.endpoint = 'laps'
),
laps_listed AS (
    SELECT feed_id, session_key, driver_number, lap_number,
        last(struct_pack(lap_duration, st_speed, time_text) ORDER BY snapshot_id, element_index) AS listed,
        last(struct_pack(lap_duration, st_speed, time_text) ORDER BY snapshot_id, element_index)
            FILTER (element_index >= cursor_before) AS published
    FROM elements
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id, session_key, driver_number, lap_number, if(published IS NULL, 'never_published', 'stale') AS status,
    listed.lap_duration AS listed_duration, published.lap_duration AS published_duration
FROM laps_listed
WHERE listed IS DISTINCT FROM published
