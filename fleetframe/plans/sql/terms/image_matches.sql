-- The images that a key finds on a host: by id, else by tag, else by short id.
SELECT *
FROM (
    SELECT host, image_id AS key, image_id, 1 AS level, 'id' AS matched_by FROM current_images
    UNION ALL
    SELECT host, written, image_id, 2, 'name' FROM image_tags JOIN valid_names USING (image)
    UNION ALL
    SELECT host, image_id[:12], image_id, 3, 'short_id' FROM current_images
)
QUALIFY level = min(level) OVER (PARTITION BY host, key)
