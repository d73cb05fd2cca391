SELECT
    host, request_id, layer_id,
    arg_max(status, seq) AS last_status,
    arg_max(current_bytes, seq) AS current_bytes,
    arg_max(total_bytes, seq) AS total_bytes,
    count(*) AS messages
FROM transfer_messages
WHERE kind IN ('progress', 'image_status')
GROUP BY ALL
