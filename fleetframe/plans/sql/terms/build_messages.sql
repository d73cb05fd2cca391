-- The valid build messages: output, else error.
WITH fields AS (
    SELECT
        *,
        coalesce(doc -> 'stream', doc -> 'Stream') AS stream_json,
        coalesce(doc -> 'error', doc -> 'Error') AS error_json,
        coalesce(doc -> 'errorDetail', doc -> 'ErrorDetail') AS detail,
        coalesce(detail -> 'message', detail -> 'Message') AS message_json,
        coalesce(detail -> 'code', detail -> 'Code', 'null') AS code_json
    FROM records
    WHERE op = 'image_build'
)
SELECT
    host, request_id, seq, pos, op, target, ts,
    CASE
        WHEN json_type(stream_json) = 'VARCHAR' THEN 'output'
        WHEN json_type(error_json) = 'VARCHAR' AND json_type(message_json) = 'VARCHAR'
            AND code_json SIMILAR TO '-?\d+|null' THEN 'error'
    END AS kind,
    if(kind = 'output', regexp_replace(stream_json ->> '$', '^[\x00- ]+|[\x00- ]+$', '', 'g'), NULL) AS text,
    if(kind = 'error', error_json ->> '$', NULL) AS error,
    if(kind = 'error', code_json::INTEGER, NULL) AS error_code
FROM fields
WHERE kind IS NOT NULL
