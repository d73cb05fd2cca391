SELECT
    host, container_id, name, image, running, exit_code, ts AS inspected_at,
    (
        SELECT min(r.ts)
        FROM capture_rows AS r
        WHERE ok AND op = 'container_remove' AND r.host = i.host AND target = container_id
    ) AS removed_at
FROM current_inspections AS i
