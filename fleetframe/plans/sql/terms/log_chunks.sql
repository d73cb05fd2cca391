-- The successful log rows.
SELECT host, request_id, seq, target AS container, channel, ts, coalesce(body, '') AS text
FROM capture_rows
WHERE ok AND op = 'container_logs'
