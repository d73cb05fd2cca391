WITH pings AS (
    SELECT
        host, ts, http_status <> 200 AS down,
        count(*) FILTER (http_status = 200) OVER (
            PARTITION BY host ORDER BY ts, request_id, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stretch
    FROM capture_rows
    WHERE op = 'ping'
),
outages AS (
    SELECT
        host, stretch, min(ts) AS began_at, max(ts) FILTER (NOT down) AS recovered_at,
        count(*) FILTER (down) AS failed_pings
    FROM pings
    GROUP BY ALL
    HAVING bool_or(down)
)
SELECT
    host, (row_number() OVER (PARTITION BY host ORDER BY stretch))::INTEGER AS outage_no, began_at, recovered_at,
    date_sub('millisecond', began_at, recovered_at) AS duration_ms,
    failed_pings,
    (
        SELECT count(*)
        FROM requests AS r
        WHERE r.host = outages.host AND op <> 'ping' AND NOT ok
            AND started_at >= began_at AND started_at < coalesce(recovered_at, 'infinity')
    ) AS failed_calls
FROM outages
