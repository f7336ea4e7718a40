WITH replayed AS (
    SELECT id, session_key, date,
        (max({undated: date IS NULL, time: date, id: id, session: session_key}) OVER (ORDER BY id)).session AS shown
    FROM stored_control
),
switches AS (
    SELECT *, lag(shown) OVER (ORDER BY id) AS previous_session_key
    FROM replayed
    QUALIFY shown IS DISTINCT FROM previous_session_key
)
SELECT id, row_number() OVER (ORDER BY id) AS switch_number, session_key, date, previous_session_key,
    row_number() OVER (PARTITION BY session_key ORDER BY id) > 1 AS is_return
FROM switches
