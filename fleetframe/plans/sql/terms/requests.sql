-- One row per request, described by its row with the lowest seq.
SELECT
    host, request_id, op, run_id, target, http_status, ok,
    min(ts) OVER request AS started_at,
    max(ts) OVER request AS ended_at,
    count(*) OVER request AS chunks,
    max(seq) OVER request + 1 - chunks AS missing_chunks,
    bool_or(is_last) OVER request AND missing_chunks = 0 AS complete
FROM capture_rows
WINDOW request AS (PARTITION BY host, request_id)
QUALIFY seq = min(seq) OVER request
