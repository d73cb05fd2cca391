-- Every value inside every distinct document, at a place such as container.Ports[].Type.
WITH documents_to_check AS (
    SELECT
        CASE op
            WHEN 'container_list' THEN 'container'
            WHEN 'container_inspect' THEN 'inspection'
            WHEN 'container_create' THEN 'creation'
            ELSE 'image'
        END AS kind,
        doc
    FROM records
    WHERE op IN ('container_list', 'container_inspect', 'container_create', 'image_list')
    UNION
    SELECT 'config', try_cast(config AS JSON) FROM container_specs
    UNION
    SELECT 'host', try_cast(coalesce(host_config, '{}') AS JSON) FROM container_specs
)
SELECT
    kind, doc, node.key, node.type, node.value, node.atom ->> '$' AS text,
    (kind || node.fullkey[2:])
        .regexp_replace('\[\d+\]', '[]', 'g')
        .regexp_replace('^inspection\.Config\b', 'config')
        .regexp_replace('^inspection\.HostConfig\b', 'host')
        .regexp_replace('^inspection\.State\b', 'state')
        .regexp_replace('^inspection\.NetworkSettings\b', 'network')
        .regexp_replace('^inspection\.Node\b', 'node') AS place
FROM documents_to_check, json_tree(doc) AS node
