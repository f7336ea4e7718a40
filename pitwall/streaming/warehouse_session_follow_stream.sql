-- Once it has caught up, the follower holds what a cold start would copy.
SELECT * FROM ${warehouse_cold_start_sync}
