WITH chains AS (
    SELECT
        host, image_id, bool_or(loops) AS cyclic, bool_or(parent_id = '') AS rooted,
        arg_max(ancestor_id, depth) AS root_id, max(depth) AS depth, sum(size)::BIGINT AS chain_bytes,
        arg_min(ancestor_id, depth) FILTER (depth > 0 AND tagged) AS base_id
    FROM image_chains
    LEFT JOIN (SELECT DISTINCT host, image_id AS ancestor_id, true AS tagged FROM image_tags) USING (host, ancestor_id)
    GROUP BY ALL
)
SELECT host, image_id, if(rooted, 'rooted', 'broken') AS chain_status, root_id, depth, chain_bytes, base_id
FROM chains
WHERE NOT cyclic
UNION ALL BY NAME
SELECT host, image_id, 'cyclic' AS chain_status FROM chains WHERE cyclic
