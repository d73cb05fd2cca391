-- The error messages and undecodable chunks of pulls, pushes and builds.
WITH messages AS (
    SELECT host, request_id, seq, kind, error, error_code FROM build_messages
    UNION ALL
    SELECT host, request_id, seq, kind, error, NULL FROM transfer_messages
)
SELECT
    host, request_id, seq, error_code,
    CASE
        WHEN kind = 'error' THEN error
        WHEN NOT json_valid(body) THEN 'malformed_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'wrong_type'
        ELSE 'unknown_message'
    END AS fault
FROM capture_rows
LEFT JOIN messages USING (host, request_id, seq)
WHERE ok AND op IN ('image_pull', 'image_push', 'image_build') AND body <> '' AND coalesce(kind, 'error') = 'error'
