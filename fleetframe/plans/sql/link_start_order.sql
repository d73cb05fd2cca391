-- A walk with more steps than its host has containers must have met a loop.
WITH RECURSIVE walks AS (
    SELECT host, container_id AS origin, container_id, 0 AS steps, count(*) OVER (PARTITION BY host) AS on_host
    FROM current_inspections
    UNION
    SELECT host, origin, holder_id, steps + 1, on_host
    FROM walks
    JOIN mentions USING (host, container_id)
    WHERE holder_id IS NOT NULL AND steps <= on_host
),
waves AS (
    SELECT host, origin AS container_id, max(steps) AS longest, bool_or(steps > on_host) AS blocked
    FROM walks
    GROUP BY ALL
)
SELECT
    host, container_id, count(DISTINCT holder_id) AS dependencies,
    count(DISTINCT name) FILTER (holder_id IS NULL) AS unresolved, if(blocked, NULL, longest) AS wave, blocked
FROM waves
LEFT JOIN mentions USING (host, container_id)
GROUP BY ALL
