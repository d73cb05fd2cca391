WITH links AS (
    SELECT
        host, container_id, (place - 1)::INTEGER AS pos,
        regexp_replace(split_part(entry, ':', 1), '^/', '') AS name, nullif(split_part(entry, ':', 2), '') AS alias
    FROM current_inspections, unnest(host_config ->> '$.Links[*]') WITH ORDINALITY AS links (entry, place)
)
SELECT host, container_id, pos, name AS target_name, alias, holder_id AS target_id
FROM links
LEFT JOIN name_holders USING (host, name)
