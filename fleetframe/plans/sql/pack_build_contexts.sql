SELECT
    context, (row_number() OVER (PARTITION BY context ORDER BY path) - 1)::INTEGER AS pos, path[2:] AS name, is_dir,
    coalesce(mode, if(is_dir, 493, 420)) AS mode,
    if(is_dir, 0, octet_length(coalesce(content, ''::BLOB))) AS size,
    if(is_dir, NULL, sha256(coalesce(content, ''::BLOB))) AS sha256,
    '' AS owner, 0 AS uid, 0 AS gid, 0::BIGINT AS mtime
FROM (SELECT DISTINCT * FROM context_files)
QUALIFY bool_and(prefix(path, '/') AND NOT list_has_any(string_split(path, '/')[2:], ['', '.', '..']))
    OVER (PARTITION BY context)
