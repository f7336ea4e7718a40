SELECT stored_laps.*,
    CASE status
        WHEN 'missing' THEN 'inserted' WHEN 'stale' THEN 'updated' WHEN 'doubled' THEN 'deduplicated' ELSE 'unchanged'
    END AS action
FROM stored_laps
LEFT JOIN ${warehouse_reconciliation} AS finding ON finding.table_name = 'driver_laps' AND finding.id = stored_laps.id
WHERE stored_laps.session_key IN (SELECT session_key FROM served_laps)
