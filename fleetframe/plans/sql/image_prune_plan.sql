WITH kept AS (
    SELECT host, image_id FROM image_tags
    UNION
    SELECT host, image_id FROM current_inspections SEMI JOIN current_containers USING (host, container_id)
    UNION
    SELECT host, image_id FROM image_chains WHERE loops AND parent_id = image_id
)
SELECT host, ancestor_id AS image_id, max(depth) + 1 AS round_no, size
FROM image_chains
LEFT JOIN kept USING (host, image_id)
GROUP BY host, ancestor_id, size
HAVING count(kept.image_id) = 0
