SELECT topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS records,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes, max(coalesce(strlen(payload), 0)) AS largest_bytes,
    count(*) FILTER (NOT is_readable) AS unreadable
FROM ${decoded_topics}
GROUP BY ALL
