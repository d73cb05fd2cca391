WITH layers AS (
    SELECT host, request_id, layer_id, arg_max(current_bytes, seq) AS moved FROM transfer_messages GROUP BY ALL
),
judged AS (
    SELECT
        if(written IS NULL, '(invalid)', coalesce(registry, '(default)')) AS label, op, started_at::DATE AS day,
        outcome, error,
        count(*) OVER (PARTITION BY label, op, day, error) AS same_error,
        (SELECT sum(moved) FROM layers AS l WHERE l.host = o.host AND l.request_id = o.request_id) AS moved
    FROM outcomes AS o
    LEFT JOIN valid_names ON written = target
    WHERE op <> 'image_build'
)
SELECT
    label AS registry, op, day,
    count(*) AS transfers,
    count(*) FILTER (outcome = 'succeeded') AS succeeded,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'incomplete') AS incomplete,
    failed / nullif(succeeded + failed, 0) AS failure_rate,
    first(error ORDER BY same_error DESC, error) FILTER (outcome = 'failed') AS top_error,
    coalesce(sum(moved), 0)::BIGINT AS bytes
FROM judged
GROUP BY label, op, day
