SELECT
    host, e.run_id,
    (row_number() OVER (PARTITION BY host, e.run_id ORDER BY phase, started_at, request_id, seq) - 1)::INTEGER AS pos,
    phase, kind, request_id, seq, ts, message_kind, detail, container_id
FROM run_events AS e
JOIN requests USING (host, request_id)
