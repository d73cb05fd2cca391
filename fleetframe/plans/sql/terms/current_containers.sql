-- The containers of each host's newest list, with their tcp and udp port rows.
SELECT
    host, id AS container_id, image, doc, prefix(doc ->> 'Status', 'Up') AS up,
    [
        {
            port: (p ->> 'PrivatePort')::INTEGER,
            protocol: p ->> 'Type',
            host_ip: p ->> 'IP',
            host_port: (p ->> 'PublicPort')::INTEGER,
            binding: (p ->> 'IP') || ':' || (p ->> 'PublicPort')
        }
        FOR p IN json_extract(doc, '$.Ports[*]') IF (p ->> 'Type') IN ('tcp', 'udp')
    ] AS port_rows
FROM listed_records
JOIN newest_lists USING (host, request_id, seq)
JOIN valid_names ON written = (doc ->> 'Image')
WHERE op = 'container_list'
