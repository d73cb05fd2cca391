SELECT
    c.host, c.request_id, c.seq, doc ->> 'Id' AS container_id, c.ts AS created_at,
    min(s.ts) AS started_at,
    date_sub('millisecond', created_at, started_at) AS latency_ms,
    started_at IS NULL AS timed_out
FROM records AS c
JOIN valid_documents USING (doc)
LEFT JOIN (SELECT * FROM capture_rows WHERE ok AND op = 'container_start') AS s
    ON s.host = c.host AND s.target = (doc ->> 'Id') AND s.ts BETWEEN c.ts AND c.ts + INTERVAL 10 MINUTE
WHERE c.op = 'container_create' AND kind = 'creation'
GROUP BY c.host, c.request_id, c.seq, container_id, created_at
