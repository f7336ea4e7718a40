-- The changelog entries that have a readable key and either delete it or have a readable payload.
WITH documents AS (
    SELECT *,
        CASE WHEN try(json_type(record_key)) = 'OBJECT' THEN record_key END AS key_doc,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM position_changelog
),
members AS (
    SELECT *, payload IS NULL AS is_deletion,
        CASE WHEN json_type(key_doc, '$.session_key') LIKE '%BIGINT'
            THEN try_cast(key_doc ->> '$.session_key' AS BIGINT) END AS session_key,
        CASE WHEN json_type(key_doc, '$.driver_number') LIKE '%BIGINT'
            THEN try_cast(key_doc ->> '$.driver_number' AS INT) END AS driver_number,
        CASE WHEN json_type(doc, '$.position') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.position' AS INT) END AS position,
        CASE WHEN json_type(doc, '$.date') = 'VARCHAR' THEN doc ->> '$.date' END AS time_text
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
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND (is_deletion OR doc IS NOT NULL)
