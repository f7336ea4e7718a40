SELECT snapshot_id, feed_id, fetched_at, 'new_session' AS action, session_key,
    lag(session_key) OVER (PARTITION BY feed_id ORDER BY snapshot_id) AS previous_session_key,
    session_key IS NOT NULL
        AND row_number() OVER (PARTITION BY feed_id, session_key ORDER BY snapshot_id) > 1 AS seen_before
FROM ${judged_polls}
WHERE endpoint = 'race_control' AND outcome = 'ok'
QUALIFY previous_session_key IS NULL OR previous_session_key IS DISTINCT FROM session_key
