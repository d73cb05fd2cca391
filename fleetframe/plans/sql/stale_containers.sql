SELECT
    host, container_id, image, image_id AS running_image_id, list_min(holders) AS tagged_image_id,
    if(holders IS NULL, 'tag_missing', 'tag_moved') AS finding
FROM current_inspections
SEMI JOIN current_containers USING (host, container_id)
LEFT JOIN (SELECT host, image, list(image_id) AS holders FROM image_tags GROUP BY ALL) USING (host, image)
WHERE running AND NOT list_contains(coalesce(holders, []), image_id)
