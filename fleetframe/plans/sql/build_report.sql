WITH contexts AS (
    SELECT
        context,
        bool_and(prefix(path, '/') AND NOT list_has_any(string_split(path, '/')[2:], ['', '.', '..'])) AS safe,
        if(safe, count(*) FILTER (NOT is_dir), NULL) AS files,
        if(safe, coalesce(sum(octet_length(content)) FILTER (NOT is_dir), 0), NULL)::BIGINT AS content_bytes
    FROM (SELECT DISTINCT * FROM context_files)
    GROUP BY context
)
SELECT DISTINCT
    host, request_id, context, image,
    coalesce(use_cache, true) AS use_cache,
    coalesce(remove_intermediate, true) AS remove_intermediate,
    coalesce(always_pull, false) AS always_pull,
    CASE WHEN safe THEN 'packed' WHEN NOT safe THEN 'unsafe' ELSE 'missing' END AS context_status,
    files, content_bytes, coalesce(outcome, 'not_captured') AS outcome, error
FROM build_requests
LEFT JOIN contexts USING (context)
LEFT JOIN (SELECT * FROM outcomes WHERE op = 'image_build') USING (host, request_id)
LEFT JOIN valid_names ON written = image_ref
