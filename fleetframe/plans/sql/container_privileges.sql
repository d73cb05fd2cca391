WITH granted AS (
    SELECT
        host, container_id, running,
        unnest(['privileged', 'cap_add', 'cap_drop', 'device']) AS kind,
        unnest([
            if((host_config ->> 'Privileged') = 'true', ['null'::JSON], []),
            host_config -> '$.CapAdd[*]',
            host_config -> '$.CapDrop[*]',
            host_config -> '$.Devices[*]'
        ]) AS entries
    FROM current_inspections
)
SELECT
    host, container_id, kind, (place - 1)::INTEGER AS pos,
    coalesce(entry ->> 'pathOnHost', entry ->> 'PathOnHost', entry ->> '$') AS item,
    coalesce(entry ->> 'pathInContainer', entry ->> 'PathInContainer') AS container_path,
    coalesce(entry ->> 'cgroupPermissions', entry ->> 'CgroupPermissions') AS permissions,
    running
FROM granted, unnest(entries) WITH ORDINALITY AS grants (entry, place)
