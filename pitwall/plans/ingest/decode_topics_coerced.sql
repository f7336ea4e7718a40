WITH quoted AS (
    SELECT *,
        try_cast(regexp_extract(doc -> '$.session_key', '^"(-?[0-9]+)"$', 1) AS BIGINT) AS quoted_session_key,
        try_cast(regexp_extract(doc -> '$.driver_number', '^"(-?[0-9]+)"$', 1) AS INT) AS quoted_driver_number,
        try_cast(regexp_extract(doc -> '$.lap_number', '^"(-?[0-9]+)"$', 1) AS INT) AS quoted_lap_number,
        try_cast(regexp_extract(doc -> '$.st_speed', '^"(-?[0-9]+)"$', 1) AS INT) AS quoted_st_speed,
        try_cast(regexp_extract(doc -> '$.position', '^"(-?[0-9]+)"$', 1) AS INT) AS quoted_position,
        try_cast(regexp_extract(doc -> '$.lap_duration', '^"(-?[0-9]+(\.[0-9]+)?)"$', 1) AS DOUBLE)
            AS quoted_lap_duration
    FROM ${decoded_topics}
    WHERE is_readable AND topic IN ('laps', 'position')
)
SELECT ingest_seq, topic,
    coalesce(session_key, quoted_session_key) AS session_key,
    coalesce(driver_number, quoted_driver_number) AS driver_number,
    event_time,
    if(topic = 'laps', coalesce(lap_duration, quoted_lap_duration), NULL) AS lap_duration,
    if(topic = 'laps', coalesce(lap_number, quoted_lap_number), NULL) AS lap_number,
    if(topic = 'laps', coalesce(st_speed, quoted_st_speed), NULL) AS st_speed,
    if(topic = 'position', coalesce(position, quoted_position), NULL) AS position,
    list_count(
        [quoted_session_key, quoted_driver_number]
        || if(topic = 'laps', [quoted_lap_duration, quoted_lap_number, quoted_st_speed], [quoted_position])
    )::INT AS coerced_fields
FROM quoted
