-- The specs whose config and host config are both valid.
SELECT spec_id, rollout, host, image, coalesce(host_config, '{}') AS host_config
FROM container_specs
JOIN valid_names ON written = (try_cast(config AS JSON) ->> 'Image')
WHERE config IN (SELECT doc::VARCHAR FROM valid_documents WHERE kind = 'config')
    AND coalesce(host_config, '{}') IN (SELECT doc::VARCHAR FROM valid_documents WHERE kind = 'host')
