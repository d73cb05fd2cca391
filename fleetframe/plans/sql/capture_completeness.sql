WITH per_request AS (
    SELECT
        host, request_id,
        count(*) AS deliveries,
        count(DISTINCT seq) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late,
        max(epoch_us(received_at) - epoch_us(ts)) AS delay_us
    FROM captures
    GROUP BY ALL
)
SELECT
    host, started_at::DATE AS day,
    count(*) AS requests,
    count(*) FILTER (NOT complete) AS incomplete,
    sum(chunks)::BIGINT AS distinct_rows,
    sum(deliveries - chunks)::BIGINT AS repeated_rows,
    sum(missing_chunks)::BIGINT AS missing_chunks,
    sum(late)::BIGINT AS late_rows,
    floor(max(delay_us) / 1000)::BIGINT AS max_delay_ms
FROM requests
JOIN per_request USING (host, request_id)
GROUP BY ALL
