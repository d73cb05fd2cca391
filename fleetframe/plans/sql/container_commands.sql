SELECT
    host, coalesce(container_id, target) AS container, image,
    count(*) FILTER (ok AND op = 'container_start') AS starts,
    count(*) FILTER (ok AND op = 'container_stop') AS stops,
    count(*) FILTER (ok AND op = 'container_restart') AS restarts,
    count(*) FILTER (ok AND op = 'container_remove') AS removals,
    count(*) FILTER (NOT ok AND (op, http_status) <> ('container_stop', 304)) AS failed,
    last(op ORDER BY started_at, request_id) FILTER (ok) AS last_command,
    max(started_at) FILTER (ok) AS last_command_at
FROM requests
LEFT JOIN found_containers USING (host, target)
WHERE op IN ('container_start', 'container_stop', 'container_restart', 'container_remove')
GROUP BY ALL
