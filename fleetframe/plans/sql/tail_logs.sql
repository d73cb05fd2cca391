SELECT
    host, request_id, seq, container,
    (row_number() OVER (PARTITION BY host, container ORDER BY ts DESC, request_id DESC, seq DESC))::INTEGER AS from_end,
    channel, ts, text
FROM log_chunks
WHERE channel IN ('stdout', 'stderr')
QUALIFY from_end <= 20
