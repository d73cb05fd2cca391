-- Every pull, push and build with its outcome and first fault.
WITH first_faults AS (
    SELECT DISTINCT ON (host, request_id) * FROM faults ORDER BY seq
)
SELECT
    r.*,
    CASE WHEN NOT ok OR fault IS NOT NULL THEN 'failed' WHEN complete THEN 'succeeded' ELSE 'incomplete' END AS outcome,
    if(ok, fault, 'http_' || http_status) AS error,
    f.seq AS error_seq,
    error_code
FROM requests AS r
LEFT JOIN first_faults AS f ON (r.host, r.request_id) = (f.host, f.request_id) AND ok
WHERE op IN ('image_pull', 'image_push', 'image_build')
