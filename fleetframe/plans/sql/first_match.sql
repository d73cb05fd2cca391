WITH matches AS (
    SELECT host, request_id, 'container_logs' AS op, container AS target, seq, ts, text
    FROM log_chunks
    WHERE contains(text, 'ready to serve')
    UNION ALL
    SELECT host, request_id, op, target, seq, ts, text FROM build_messages WHERE contains(text, 'warning')
)
SELECT matches.*, date_sub('millisecond', started_at, ts) AS after_ms
FROM matches
JOIN requests USING (host, request_id)
QUALIFY seq = min(seq) OVER (PARTITION BY host, request_id)
