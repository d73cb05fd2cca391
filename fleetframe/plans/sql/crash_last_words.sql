WITH crashes AS (
    SELECT DISTINCT ON (host, container_id, finished_at) *
    FROM inspections
    WHERE NOT running AND exit_code <> 0 AND finished_at IS NOT NULL
    ORDER BY ts DESC, request_id DESC, seq DESC
)
SELECT
    c.host, container_id, finished_at, exit_code, image,
    count(l.seq) AS stderr_chunks, last(text ORDER BY l.ts, l.request_id, l.seq) AS last_text, max(l.ts) AS last_ts
FROM crashes AS c
LEFT JOIN (SELECT * FROM log_chunks WHERE channel = 'stderr') AS l
    ON l.host = c.host
    AND regexp_replace(container, '^/', '') IN (container_id, container_id[:12], name)
    AND date_trunc('millisecond', l.ts) BETWEEN finished_at - INTERVAL 5 MINUTE AND finished_at
GROUP BY ALL
