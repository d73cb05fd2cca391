-- The valid pull and push messages, with the fields of the first kind that fits.
WITH fields AS (
    SELECT
        *,
        coalesce(doc -> 'status', doc -> 'Status') AS status_json,
        coalesce(doc -> 'id', doc -> 'Id') AS id_json,
        coalesce(doc -> 'progress', doc -> 'Progress') AS progress_json,
        coalesce(doc -> 'error', doc -> 'Error') AS error_json,
        coalesce(doc -> 'progressDetail', doc -> 'ProgressDetail') AS detail,
        coalesce(detail -> 'current', detail -> 'Current') AS current_json,
        coalesce(detail -> 'total', detail -> 'Total', 'null') AS total_json,
        coalesce(detail -> 'start', detail -> 'Start', 'null') AS start_json
    FROM records
    WHERE op IN ('image_pull', 'image_push')
)
SELECT
    host, request_id, seq, pos, op, run_id, target, ts,
    CASE
        WHEN json_type(status_json) = 'VARCHAR' AND json_type(id_json) = 'VARCHAR'
            AND json_type(progress_json) = 'VARCHAR' AND current_json SIMILAR TO '-?\d+'
            AND total_json SIMILAR TO '-?\d+|null' AND start_json SIMILAR TO '-?\d+|null' THEN 'progress'
        WHEN json_type(error_json) = 'VARCHAR' THEN 'error'
        WHEN json_type(status_json) = 'VARCHAR' AND json_type(id_json) = 'VARCHAR' THEN 'image_status'
        WHEN json_type(status_json) = 'VARCHAR' THEN 'status'
    END AS kind,
    if(kind <> 'error', status_json ->> '$', NULL) AS status,
    if(kind IN ('progress', 'image_status'), id_json ->> '$', NULL) AS layer_id,
    if(kind = 'error', error_json ->> '$', NULL) AS error,
    if(kind = 'progress', current_json::BIGINT, NULL) AS current_bytes,
    if(kind = 'progress', total_json::BIGINT, NULL) AS total_bytes
FROM fields
WHERE kind IS NOT NULL
