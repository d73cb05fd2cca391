SELECT
    host, container_id, created, started_at, finished_at,
    date_diff('millisecond', created, started_at) AS start_delay_ms,
    if(NOT running AND finished_at >= started_at, date_diff('millisecond', started_at, finished_at), NULL) AS run_ms,
    running, exit_code
FROM current_inspections
