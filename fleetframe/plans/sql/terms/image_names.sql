-- Every text that is read as an image name, with its parts and canonical form or its reject reason.
WITH texts AS (
    SELECT text AS written FROM document_values WHERE place IN ('container.Image', 'config.Image', 'image.RepoTags[]')
    UNION SELECT target FROM captures
    UNION SELECT image_ref FROM image_refs
    UNION SELECT image_ref FROM build_requests
    UNION SELECT lookup_key FROM lookup_keys
    UNION SELECT unnest([source_ref, target_ref]) FROM retag_requests
),
parts AS (
    SELECT
        written,
        nullif(regexp_extract(written, '^([^/]*[.:][^/]*|localhost)/', 1), '') AS registry,
        written[coalesce(length(registry) + 2, 1):] AS path,
        if(contains(path, '/'), split_part(path, '/', 1), NULL) AS namespace,
        path[coalesce(length(namespace) + 2, 1):] AS rest,
        split_part(rest, ':', 1) AS repository,
        if(contains(rest, ':'), rest[length(repository) + 2:], 'latest') AS tag
    FROM texts
    WHERE written IS NOT NULL
)
SELECT
    written, registry, namespace, repository, tag,
    concat_ws('/', registry, namespace, repository) AS name_without_tag,
    name_without_tag || ':' || tag AS image,
    CASE
        WHEN registry IS NULL AND contains(rest, '/') THEN 'invalid_registry'
        WHEN length(namespace) > 255 OR NOT regexp_matches(namespace, '[a-z0-9]') THEN 'invalid_namespace'
        WHEN length(repository) > 255 OR NOT regexp_matches(repository, '[a-z0-9]') THEN 'invalid_repository'
        WHEN tag NOT SIMILAR TO '\w[\w.-]{0,128}|<none>' THEN 'invalid_tag'
    END AS error_reason
FROM parts
