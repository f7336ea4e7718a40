-- Every topic record with its strictly typed top-level members, whatever topic declares them.
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc FROM topic_records
),
members AS (
    SELECT *, doc IS NOT NULL AS is_readable,
        CASE WHEN json_type(doc, '$.session_key') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.session_key' AS BIGINT) END AS session_key,
        CASE WHEN json_type(doc, '$.driver_number') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.driver_number' AS INT) END AS driver_number,
        CASE WHEN json_type(doc, '$.lap_number') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.lap_number' AS INT) END AS lap_number,
        CASE WHEN json_type(doc, '$.st_speed') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.st_speed' AS INT) END AS st_speed,
        CASE WHEN json_type(doc, '$.position') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.position' AS INT) END AS position,
        CASE WHEN json_type(doc, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.lap_duration' AS DOUBLE) END AS lap_duration,
        CASE WHEN json_type(doc, '$.name_acronym') = 'VARCHAR' THEN doc ->> '$.name_acronym' END AS name_acronym,
        CASE WHEN json_type(doc, '$.team_name') = 'VARCHAR' THEN doc ->> '$.team_name' END AS team_name,
        CASE WHEN json_type(doc, '$.team_colour') = 'VARCHAR' THEN doc ->> '$.team_colour' END AS team_colour,
        CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN doc ->> '$.category' END AS category,
        CASE WHEN json_type(doc, '$.flag') = 'VARCHAR' THEN doc ->> '$.flag' END AS flag,
        CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS message,
        if(topic = 'laps', '$.date_start', '$.date') AS time_path,
        CASE WHEN json_type(doc, time_path) = 'VARCHAR' THEN doc ->> time_path END AS time_text
    FROM documents
)
SELECT *,
    CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3}|\.\d{6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    ) THEN try_cast(regexp_extract(time_text, '^.{19}(\.\d{3})?') AS TIMESTAMP) END AS clock_time,
    regexp_extract(time_text, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS zone,
    CASE WHEN clock_time IS NULL THEN NULL WHEN zone['sign'] = '' THEN 0
        ELSE if(zone['sign'] = '-', -1, 1) * (zone['hours']::INT * 60 + zone['minutes']::INT) END AS offset_minutes,
    timezone('UTC', clock_time - to_minutes(offset_minutes)) AS event_time
FROM members
