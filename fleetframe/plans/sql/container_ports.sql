WITH listed AS (
    SELECT host, container_id, unnest(port_rows, recursive := true) FROM current_containers
),
inspected AS (
    SELECT
        host, container_id, unnest(['configured', 'live']) AS origin,
        unnest([host_config -> 'PortBindings', doc -> '$.NetworkSettings.Ports']) AS port_map
    FROM current_inspections
)
SELECT host, container_id, 'listed' AS origin, port, protocol, host_ip, host_port FROM listed WHERE binding IS NOT NULL
UNION ALL
SELECT host, container_id, 'listed', port, protocol, NULL, NULL FROM listed GROUP BY ALL HAVING count(binding) = 0
UNION ALL
SELECT DISTINCT host, container_id, 'exposed', split_part(key, '/', 1)::INTEGER, split_part(key, '/', 2), NULL, NULL
FROM current_inspections, unnest(json_keys(doc, '$.Config.ExposedPorts')) AS exposed (key)
UNION ALL
SELECT host, container_id, origin, port, protocol, host_ip, host_port FROM inspected JOIN port_bindings USING (port_map)
