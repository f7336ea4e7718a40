-- Every snapshot with its outcome and, if it is usable, its elements.
WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY' THEN body END -> '$[*]' AS items
    FROM api_snapshots
)
SELECT snapshot_id, feed_id, endpoint, fetched_at,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN items IS NULL OR len([item FOR item IN items IF json_type(item) = 'OBJECT']) < len(items) THEN 'malformed'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN items END AS elements,
    coalesce(len(elements), 0) AS record_count,
    CASE WHEN json_type(elements[1], '$.session_key') LIKE '%BIGINT'
        THEN try_cast(elements[1] ->> '$.session_key' AS BIGINT) END AS session_key
FROM bodies
