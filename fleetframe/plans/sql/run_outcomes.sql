WITH runs AS (
    SELECT
        r.host, r.run_id, min(r.started_at) AS began_at,
        first(c.target ORDER BY c.ts, request_id, c.seq) FILTER (c.op = 'container_create') AS written,
        first(c.target ORDER BY c.ts, request_id, c.seq) FILTER (c.op = 'container_start' AND c.ok) AS container_id,
        min(c.ts) FILTER (c.op = 'container_start' AND c.ok) AS up_at,
        bool_or(r.op = 'image_pull') AS pulled,
        CASE
            WHEN up_at IS NOT NULL THEN 'started'
            WHEN bool_or(r.op = 'image_pull' AND o.outcome = 'failed') THEN 'pull_failed'
            WHEN bool_or(c.op = 'container_start') THEN 'start_failed'
            WHEN bool_or(c.op = 'container_create' AND c.ok) THEN 'created'
            ELSE 'not_created'
        END AS outcome
    FROM requests AS r
    JOIN capture_rows AS c USING (host, request_id)
    LEFT JOIN outcomes AS o USING (host, request_id)
    WHERE r.run_id IS NOT NULL
    GROUP BY r.host, r.run_id
)
SELECT host, run_id, image, pulled, outcome, container_id, date_sub('millisecond', began_at, up_at) AS wait_ms
FROM runs
LEFT JOIN valid_names USING (written)
