SELECT min(ingest_seq) AS first_seq, session_key, date, category, flag, message, count(*) AS deliveries
FROM race_control
GROUP BY ALL
