WITH RECURSIVE routes AS (
    SELECT
        host, container_id AS heir, container_id, 0 AS hops, true AS writable,
        count(*) OVER (PARTITION BY host) AS on_host
    FROM current_inspections
    UNION
    SELECT host, heir, holder_id, hops + 1, writable AND NOT suffix(entry, ':ro'), on_host
    FROM routes
    JOIN mentions USING (host, container_id)
    WHERE inherits AND hops < on_host
)
SELECT
    host, heir AS container_id, source.container_id AS source_id, mount.key AS container_path,
    mount.value ->> '$' AS host_path, min(hops) AS hops,
    bool_or(writable AND coalesce(((doc -> 'VolumesRW')::MAP(VARCHAR, BOOLEAN))[mount.key], false)) AS rw
FROM routes
JOIN current_inspections AS source USING (host, container_id), json_each(doc -> 'Volumes') AS mount
WHERE heir <> source.container_id AND mount.key IS NOT NULL
GROUP BY ALL
