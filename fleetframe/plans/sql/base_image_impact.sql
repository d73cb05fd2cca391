SELECT
    ancestor_id AS image_id, names.image,
    count(DISTINCT c.host) AS hosts,
    count(DISTINCT c.image_id) FILTER (depth > 0) AS derived_images,
    count(container_id) AS containers,
    count(DISTINCT i.host) AS container_hosts
FROM image_chains AS c
JOIN (SELECT image_id AS ancestor_id, min(image) AS image FROM image_tags GROUP BY ALL) AS names USING (ancestor_id)
LEFT JOIN current_inspections AS i ON i.host = c.host AND i.image_id = c.image_id AND running
GROUP BY ancestor_id, names.image
