-- Each current image with every image of its chain of parents, itself included, each once.
WITH RECURSIVE chain AS (
    SELECT host, image_id, image_id AS ancestor_id, parent_id, size, 0 AS depth, [image_id] AS passed
    FROM current_images
    UNION ALL
    SELECT chain.host, chain.image_id, i.image_id, i.parent_id, i.size, depth + 1, list_append(passed, i.image_id)
    FROM chain
    JOIN current_images AS i ON i.host = chain.host AND i.image_id = chain.parent_id
    WHERE chain.parent_id <> '' AND NOT list_contains(passed, i.image_id)
)
SELECT * EXCLUDE (passed), parent_id <> '' AND list_contains(passed, parent_id) AS loops FROM chain
