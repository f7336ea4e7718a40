WITH declared(topic, fields) AS (
    VALUES
        ('laps', ['session_key', 'date_start', 'driver_number', 'lap_duration', 'lap_number', 'st_speed']),
        ('position', ['session_key', 'driver_number', 'date', 'position']),
        ('drivers', ['session_key', 'driver_number', 'name_acronym', 'team_name', 'team_colour']),
        ('race_control', ['session_key', 'date', 'category', 'flag', 'message'])
),
cells AS (SELECT *, unnest(fields) AS field_name FROM ${decoded_topics} JOIN declared USING (topic)),
judged AS (
    SELECT topic, field_name, is_readable, json_type(doc, '$.' || field_name) AS kind,
        CASE field_name
            WHEN 'session_key' THEN session_key IS NOT NULL
            WHEN 'driver_number' THEN driver_number IS NOT NULL
            WHEN 'lap_duration' THEN lap_duration IS NOT NULL
            WHEN 'lap_number' THEN lap_number IS NOT NULL
            WHEN 'st_speed' THEN st_speed IS NOT NULL
            WHEN 'position' THEN position IS NOT NULL
            WHEN 'date' THEN event_time IS NOT NULL
            WHEN 'date_start' THEN event_time IS NOT NULL
            ELSE kind = 'VARCHAR'
        END AS is_valid
    FROM cells
)
SELECT topic, field_name, count(*) AS records,
    count(*) FILTER (NOT is_readable) AS unreadable,
    count(*) FILTER (is_readable AND kind IS NULL) AS missing,
    count(*) FILTER (kind = 'NULL') AS explicit_null,
    count(*) FILTER (is_valid) AS valid,
    count(*) FILTER (kind <> 'NULL' AND NOT is_valid) AS invalid
FROM judged
GROUP BY ALL
