SELECT * EXCLUDE (version, changed_fields)
FROM ${lap_changes}
WHERE date_start IS NOT NULL AND lap_duration IS NOT NULL AND st_speed IS NOT NULL
