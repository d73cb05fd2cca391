WITH totals AS (
    SELECT
        op, strftime(started_at, '%Y-%m-%d') AS day, host,
        count(*) AS calls,
        count(*) FILTER (NOT ok) AS failures,
        count(*) FILTER (http_status = 500) AS server_errors
    FROM requests
    GROUP BY GROUPING SETS ((op, day), (op), (day), (host), ())
)
SELECT
    CASE
        WHEN op IS NOT NULL THEN if(day IS NULL, 'op', 'op_day')
        WHEN day IS NOT NULL THEN 'day'
        ELSE if(host IS NULL, 'total', 'host')
    END AS level,
    coalesce(op, 'all') AS op, coalesce(day, 'all') AS day, coalesce(host, 'all') AS host,
    calls, failures, server_errors, failures / calls AS failure_rate
FROM totals
