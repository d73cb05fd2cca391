WITH sources AS (
    SELECT retag_id, count(m.image_id) AS matches, if(matches = 1, min(m.image_id), NULL) AS image_id
    FROM retag_requests AS r
    LEFT JOIN image_matches AS m ON m.host = r.host AND key = source_ref
    GROUP BY retag_id
)
SELECT
    retag_id, image_id, name_without_tag AS repo, tag,
    CASE
        WHEN written IS NULL THEN 'invalid_target'
        WHEN matches = 0 THEN 'image_not_found'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN holders IS NULL THEN 'tagged'
        WHEN holders = [image_id] THEN 'unchanged'
        ELSE if(forced, 'moved', 'conflict')
    END AS outcome
FROM retag_requests
JOIN sources USING (retag_id)
LEFT JOIN valid_names ON written = target_ref
LEFT JOIN (SELECT host, image, list(image_id) AS holders FROM image_tags GROUP BY ALL) USING (host, image)
