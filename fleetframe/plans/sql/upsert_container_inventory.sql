SELECT
    host, id AS container_id,
    last(image ORDER BY ts, request_id, seq) AS image,
    last(doc ->> 'Status' ORDER BY ts, request_id, seq) AS status,
    min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings, count(newest_lists.host) > 0 AS present
FROM listed_records
LEFT JOIN newest_lists USING (host, request_id, seq)
JOIN valid_names ON written = (doc ->> 'Image')
WHERE op = 'container_list'
GROUP BY ALL
