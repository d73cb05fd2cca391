SELECT
    host, container_id, (place - 1)::INTEGER AS pos,
    split_part(entry, ':', 1) AS host_path, split_part(entry, ':', 2) AS container_path,
    split_part(entry, ':', 3) <> 'ro' AS rw
FROM current_inspections, unnest(host_config ->> '$.Binds[*]') WITH ORDINALITY AS binds (entry, place)
