-- Each host's newest successful container list and image list.
SELECT DISTINCT ON (host, op) host, request_id, seq
FROM capture_rows
WHERE ok AND op IN ('container_list', 'image_list')
ORDER BY ts DESC, request_id DESC, seq DESC
