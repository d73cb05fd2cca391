SELECT
    host, container_id, volume.key AS container_path, volume.value ->> '$' AS host_path,
    coalesce(from_json(doc -> 'VolumesRW', '"MAP(VARCHAR, BOOLEAN)"')[volume.key], false) AS rw
FROM current_inspections, json_each(doc -> 'Volumes') AS volume
WHERE volume.type = 'VARCHAR'
