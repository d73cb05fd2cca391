WITH claims AS (
    SELECT DISTINCT spec_id, protocol, host_port, if(host_ip = '', '0.0.0.0', host_ip) AS host_ip, host, rollout
    FROM valid_specs
    JOIN port_bindings ON port_map = (host_config -> 'PortBindings')
    WHERE host_port IS NOT NULL
),
rivals AS (
    SELECT host, container_id, unnest(port_rows, recursive := true) FROM current_containers WHERE up
    UNION ALL BY NAME
    SELECT * FROM claims
)
SELECT claim.*, count(DISTINCT rival.container_id) AS containers, count(DISTINCT rival.spec_id) AS other_specs
FROM claims AS claim
JOIN rivals AS rival USING (host, protocol, host_port)
WHERE rival.host_ip IS NOT NULL
    AND (claim.host_ip = '0.0.0.0' OR rival.host_ip IN ('', '0.0.0.0', claim.host_ip))
    AND (rival.spec_id IS NULL OR (rival.rollout = claim.rollout AND rival.spec_id <> claim.spec_id))
GROUP BY ALL
