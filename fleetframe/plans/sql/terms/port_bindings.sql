-- The ports of each port map in inspections and specs: one row per binding, or one without any.
WITH port_maps AS (
    SELECT unnest([host_config -> 'PortBindings', doc -> '$.NetworkSettings.Ports']) AS port_map
    FROM current_inspections
    UNION
    SELECT host_config -> 'PortBindings' FROM valid_specs
),
ports AS (
    SELECT
        port_map, entry.key, json_extract(entry.value, '$[*]') AS given,
        list_bool_and([json_type(b, ['HostIp', 'HostPort']) IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR'] FOR b IN given])
            AS bound
    FROM port_maps, json_each(port_map) AS entry
    WHERE entry.key IS NOT NULL
)
SELECT
    port_map, split_part(key, '/', 1)::INTEGER AS port, split_part(key, '/', 2) AS protocol,
    binding ->> 'HostIp' AS host_ip, (binding ->> 'HostPort')::INTEGER AS host_port
FROM (SELECT port_map, key, unnest(if(bound, given, [NULL])) AS binding FROM ports)
