-- The documents in which no value is mistyped, lacks a required key or breaks a rule.
WITH expectations AS (
    SELECT
        *,
        CASE place
            WHEN 'container' THEN ['Id', 'Command', 'Created', 'Image', 'Status']
            WHEN 'container.Ports[]' THEN ['PrivatePort', 'Type']
            WHEN 'image' THEN ['Id', 'ParentId', 'Created', 'Size', 'VirtualSize']
            WHEN 'creation' THEN ['Id']
            WHEN 'config' THEN ['Image']
            WHEN 'host' THEN []
            WHEN 'host.Devices[]' THEN []
            WHEN 'host.RestartPolicy' THEN if((value ->> 'Name') = 'on-failure', ['MaximumRetryCount'], ['Name'])
            WHEN 'inspection' THEN [
                'Id', 'Name', 'Created', 'Path', 'Args', 'Image', 'ResolvConfPath', 'HostnamePath', 'HostsPath',
                'Config', 'HostConfig', 'State', 'NetworkSettings'
            ]
            WHEN 'state' THEN ['Running', 'Paused', 'Restarting', 'Pid', 'ExitCode', 'StartedAt', 'FinishedAt']
            WHEN 'network' THEN ['IPAddress', 'IPPrefixLen', 'Gateway', 'Bridge']
            WHEN 'node' THEN ['ID', 'Name', 'Addr', 'IP', 'Memory', 'Cpus']
        END AS required_keys,
        regexp_replace(place, '\[\]$', '') SIMILAR TO
            'container\.(Names|Ports)|image\.RepoTags|creation\.Warnings|inspection\.Args|config\.(Entrypoint|Cmd|Env)|'
            'host\.(Links|Binds|VolumesFrom|Dns|DnsSearch|CapAdd|CapDrop|Devices)' AS in_list,
        place SIMILAR TO '(?s)((container|image|config|node)\.Labels|inspection\.Volumes(RW)?)\..*'
            OR (in_list AND suffix(place, '[]')) AS is_member,
        CASE
            WHEN required_keys IS NOT NULL OR place SIMILAR TO
                '(container|image|config|node)\.Labels|config\.(ExposedPorts|Volumes)|host\.PortBindings|'
                'network\.Ports|inspection\.Volumes(RW)?' THEN type = 'OBJECT'
            WHEN in_list AND NOT is_member THEN type = 'ARRAY'
            WHEN place SIMILAR TO
                'config\.(AttachStd(in|out|err)|Tty|OpenStdin|StdinOnce|NetworkDisabled)|inspection\.VolumesRW\..*|'
                'host\.(PublishAllPorts|ReadonlyRootfs|Privileged)|state\.(Running|Paused|Restarting)'
                THEN type = 'BOOLEAN'
            WHEN place SIMILAR TO
                '(container|image)\.Created|image\.(Virtual)?Size|host\.(Memory(Swap|Reservation)?|CpuShares)|'
                'node\.(Memory|Cpus)' THEN suffix(type, 'BIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN place SIMILAR TO 'container\.Ports\[\]\.(Private|Public)Port|state\.(Pid|ExitCode)|'
                'network\.IPPrefixLen' THEN suffix(type, 'BIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN is_member OR place SIMILAR TO
                'container\.(Id|Command|Image|Status|Ports\[\]\.(Type|IP))|image\.(Parent)?Id|creation\.Id|'
                'config\.(Image|WorkingDir|User|Hostname|Domain[nN]ame)|state\.(Started|Finished)At|'
                'host\.(NetworkMode|CpusetCpus|RestartPolicy\.Name)|network\.(IPAddress|Gateway|Bridge)|'
                'inspection\.(Id|Name|Created|Image|(ResolvConf|Hostname|Hosts)?Path|(Mount|Process)Label)|'
                'node\.(ID|Name|Addr|IP)' THEN type = 'VARCHAR'
        END AS well_typed
    FROM document_values
)
SELECT kind, doc
FROM expectations
GROUP BY kind, doc
HAVING bool_and(
    CASE
        WHEN place SIMILAR TO '(config\.ExposedPorts|host\.PortBindings|network\.Ports)\.[^.\[]*'
            AND key NOT SIMILAR TO '\d{1,9}/(tcp|udp)' THEN false
        WHEN type = 'NULL' THEN NOT is_member AND key IS NOT NULL
        WHEN NOT well_typed THEN false
        WHEN list_bool_or([coalesce(json_type(value, k), 'NULL') = 'NULL' FOR k IN required_keys]) THEN false
        WHEN place IN ('container.Image', 'config.Image', 'image.RepoTags[]')
            THEN text IN (SELECT written FROM valid_names)
        WHEN place = 'inspection.Created' THEN text IN (SELECT written FROM api_times)
        WHEN place SIMILAR TO '(host\.PortBindings|network\.Ports)\.[^.\[]*'
            THEN list_bool_and([port SIMILAR TO '\d{1,9}' FOR port IN json_extract_string(value, '$[*].HostPort')])
                OR list_bool_or([
                    json_type(binding, ['HostIp', 'HostPort']) IS DISTINCT FROM ['VARCHAR', 'VARCHAR']
                    FOR binding IN json_extract(value, '$[*]')
                ])
        WHEN place = 'host.Devices[]' THEN len([
            k FOR k IN json_keys(value)
            IF k SIMILAR TO '[pP]athOnHost|[pP]athInContainer|[cC]groupPermissions' AND json_type(value, k) = 'VARCHAR'
        ]) = 3
        WHEN place = 'host.Binds[]' THEN rtrim(text, ':') SIMILAR TO '[^:]*:[^:]*(:ro)?'
        WHEN place = 'host.Links[]' THEN rtrim(text, ':') SIMILAR TO '[^:]*(:[^:]*)?'
        WHEN place = 'host.RestartPolicy.Name' THEN text IN ('', 'always', 'on-failure')
        ELSE true
    END
)
