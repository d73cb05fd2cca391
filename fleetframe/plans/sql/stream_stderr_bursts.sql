WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY host, container ORDER BY ts) + INTERVAL 5 MINUTE AS after_pause
    FROM log_chunks
    WHERE channel = 'stderr' AND container IS NOT NULL
)
SELECT
    host, container, min(ts) AS began_at, max(ts) AS ended_at, count(*) AS chunks, sum(strlen(text))::BIGINT AS bytes
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host, container ORDER BY ts) AS burst FROM gaps)
GROUP BY host, container, burst
HAVING count(*) >= 3
