WITH observed AS (
    SELECT
        host, container_id, ts, request_id, seq, exit_code, started_at,
        CASE
            WHEN (doc ->> '$.State.Restarting')::BOOLEAN THEN 'restarting'
            WHEN (doc ->> '$.State.Paused')::BOOLEAN THEN 'paused'
            WHEN running THEN 'running'
            ELSE if(finished_at IS NULL, 'created', 'exited')
        END AS state,
        (state, exit_code, started_at) IS DISTINCT FROM lag((state, exit_code, started_at)) OVER history AS begins,
        count(*) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
    FROM inspections
    WINDOW history AS (PARTITION BY host, container_id ORDER BY ts, request_id, seq)
)
SELECT
    host, container_id, (row_number() OVER history)::INTEGER AS version, state, exit_code, started_at,
    ts AS valid_from, lead(ts) OVER history AS valid_to, remaining - lead(remaining, 1, 0) OVER history AS observations
FROM observed
WHERE begins
WINDOW history AS (PARTITION BY host, container_id ORDER BY ts, request_id, seq)
