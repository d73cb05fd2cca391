SELECT host, request_id, seq, container, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ ') || text AS line
FROM log_chunks
SEMI JOIN (SELECT host, lookup_key AS container FROM lookup_keys WHERE kind = 'container') USING (host, container)
WHERE channel = 'stdout' AND ts >= TIMESTAMP '2025-03-08'
