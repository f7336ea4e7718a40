WITH statuses AS ${status_messages},
started AS (
    SELECT lap.*, timed.duration_ms,
        (SELECT arg_max(status, date) FROM statuses WHERE session_key = lap.session_key AND date <= lap.date_start)
            AS start_status,
        EXISTS (
            FROM statuses
            WHERE session_key = lap.session_key AND status IN ('YELLOW', 'SC', 'RED')
                AND date > lap.date_start AND epoch_us(date) < epoch_us(lap.date_start) + timed.duration_ms * 1000
        ) AS meets_caution
    FROM stored_laps AS lap LEFT JOIN ${timed_laps} AS timed USING (id)
)
SELECT id, session_key, driver_number, lap_number, start_status,
    CASE WHEN date_start IS NOT NULL AND duration_ms IS NOT NULL
        THEN meets_caution OR coalesce(start_status IN ('YELLOW', 'SC', 'RED'), false) END AS under_caution
FROM started
