-- Each car's last driver record among those whose texts fit the store.
SELECT DISTINCT ON (session_key, driver_number) session_key, driver_number, name_acronym, team_name, team_colour
FROM drivers
WHERE greatest(length(name_acronym), length(team_name), length(team_colour), 0) <= 255
ORDER BY ingest_seq DESC
