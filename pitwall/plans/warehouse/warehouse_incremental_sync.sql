SELECT *, max(id) OVER (PARTITION BY table_name) AS new_cursor
FROM ${warehouse_cold_start_sync} AS kept
WHERE NOT EXISTS (
    FROM ${served_rows} AS served
    WHERE served.table_name = kept.table_name AND served.session_key = kept.session_key AND served.id >= kept.id
)
