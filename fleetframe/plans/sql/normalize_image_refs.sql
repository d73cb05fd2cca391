SELECT ref_id, v.registry, v.namespace, v.repository, v.tag, v.image, v.name_without_tag,
    if(image_ref IS NULL, 'missing_field', error_reason) AS error_reason
FROM image_refs
LEFT JOIN image_names AS n ON n.written = image_ref
LEFT JOIN valid_names AS v ON v.written = image_ref
