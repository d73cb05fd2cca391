-- The pull messages and container starts that belong to a run.
SELECT
    host, request_id, seq, run_id, ts, 0 AS phase, 'creating_image' AS kind, m.kind AS message_kind,
    coalesce(error, status) AS detail, NULL AS container_id
FROM transfer_messages AS m
WHERE op = 'image_pull' AND run_id IS NOT NULL
UNION ALL
SELECT host, request_id, seq, run_id, ts, 1, 'container_started', NULL, NULL, target
FROM capture_rows
WHERE ok AND op = 'container_start' AND run_id IS NOT NULL
