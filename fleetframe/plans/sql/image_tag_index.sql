SELECT
    host, image_id, coalesce(image, '<none>:<none>') AS image, image_id[:12] AS short_id,
    coalesce(name_without_tag, '<none>') AS name_without_tag, coalesce(tag, '<none>') AS tag,
    image_tags.image IS NULL AS untagged
FROM current_images
LEFT JOIN image_tags USING (host, image_id)
