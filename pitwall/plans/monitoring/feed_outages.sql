WITH polls AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER endpoint AS successes, lead(fetched_at) OVER endpoint AS next_at
    FROM api_snapshots
    WINDOW endpoint AS (PARTITION BY feed_id, endpoint ORDER BY snapshot_id)
)
SELECT feed_id, endpoint, min(snapshot_id) AS first_snapshot_id, count(*) AS failed_polls,
    first(fetched_at ORDER BY snapshot_id) AS started_at, last(next_at ORDER BY snapshot_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000 AS outage_ms
FROM polls
WHERE http_status IS DISTINCT FROM 200
GROUP BY feed_id, endpoint, successes
