WITH candidates AS (
    SELECT
        lookup_id, container_id,
        CASE
            WHEN lookup_key = container_id THEN 1
            WHEN regexp_replace(lookup_key, '^/', '') = name THEN 2
            WHEN lookup_key = container_id[:12] THEN 3
        END AS level
    FROM lookup_keys
    JOIN current_inspections USING (host)
    QUALIFY level = min(level) OVER (PARTITION BY lookup_id)
),
found AS (
    SELECT lookup_id, level, count(*) AS matches, if(matches = 1, min(container_id), NULL) AS container_id
    FROM candidates
    GROUP BY lookup_id, level
)
SELECT
    lookup_id, CASE WHEN matches = 1 THEN 'found' WHEN matches > 1 THEN 'ambiguous' ELSE 'not_found' END AS outcome,
    ['id', 'name', 'short_id'][level] AS matched_by, coalesce(matches, 0) AS matches,
    container_id, image, running, doc ->> '$.NetworkSettings.IPAddress' AS ip_address
FROM lookup_keys
LEFT JOIN found USING (lookup_id)
LEFT JOIN current_inspections USING (host, container_id)
WHERE kind = 'container'
