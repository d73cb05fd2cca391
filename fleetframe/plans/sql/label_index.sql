WITH owners AS (
    SELECT host, 'container' AS entity_kind, container_id AS entity_id, doc -> 'Labels' AS map FROM current_containers
    UNION SELECT host, 'image', image_id, doc -> 'Labels' FROM current_images
    UNION SELECT host, 'config', container_id, doc -> '$.Config.Labels' FROM current_inspections
    UNION SELECT host, 'node', doc ->> '$.Node.ID', doc -> '$.Node.Labels' FROM current_inspections
)
SELECT DISTINCT host, entity_kind, entity_id, label.key AS label_key, label.value ->> '$' AS label_value
FROM owners, json_each(map) AS label
WHERE label.type = 'VARCHAR'
QUALIFY label.id = max(label.id) OVER (PARTITION BY map, label.key)
