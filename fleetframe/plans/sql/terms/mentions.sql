-- Every link and inherited volume, with the container that its name leads to, if any.
WITH entries AS (
    SELECT host, container_id, false AS inherits, unnest(host_config ->> '$.Links[*]') AS entry
    FROM current_inspections
    UNION ALL
    SELECT host, container_id, true, unnest(host_config ->> '$.VolumesFrom[*]') FROM current_inspections
)
SELECT *
FROM (SELECT *, regexp_replace(split_part(entry, ':', 1), '^/', '') AS name FROM entries)
LEFT JOIN name_holders USING (host, name)
