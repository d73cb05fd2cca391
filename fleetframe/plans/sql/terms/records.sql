-- The JSON objects of successful rows: the elements of a body where a list is due, else the body.
WITH bodies AS (
    SELECT
        *,
        CASE
            WHEN op IN ('container_list', 'image_list') OR (op = 'image_remove' AND NOT chunked)
                THEN json_extract(try_cast(body AS JSON), '$[*]')
            ELSE [try_cast(body AS JSON)]
        END AS docs
    FROM capture_rows
    WHERE ok AND op <> 'container_logs'
)
SELECT *
FROM (
    SELECT
        host, request_id, seq, op, run_id, target, ts,
        (generate_subscripts(docs, 1) - 1)::INTEGER AS pos,
        unnest(docs) AS doc
    FROM bodies
)
WHERE json_type(doc) = 'OBJECT'
