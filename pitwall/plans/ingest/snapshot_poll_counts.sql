SELECT snapshot_id, feed_id, endpoint, outcome, record_count,
    greatest(record_count - cursor_before, 0) AS new_count,
    greatest(record_count, cursor_before) AS cursor_after,
    outcome = 'ok' AND record_count < cursor_before AS shrank
FROM ${poll_cursors}
