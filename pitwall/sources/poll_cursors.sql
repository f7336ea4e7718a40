-- Every poll with its epoch, the last session start in its feed, and the cursor that it meets.
WITH epochs AS (
    SELECT poll.* EXCLUDE (elements),
        max(start.snapshot_id) OVER (PARTITION BY poll.feed_id ORDER BY poll.snapshot_id) AS epoch
    FROM ${judged_polls} AS poll LEFT JOIN ${new_session_events} AS start ON poll.snapshot_id = start.snapshot_id
)
SELECT *, coalesce(max(record_count) OVER earlier, 0) AS cursor_before
FROM epochs
WINDOW earlier AS (
    PARTITION BY feed_id, epoch, endpoint ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
