WITH found AS (
    SELECT lookup_id,
    k.host, matched_by, count(m.image_id) AS matches, if(matches = 1, min(m.image_id), NULL) AS image_id
    FROM lookup_keys AS k
    LEFT JOIN image_matches AS m ON m.host = k.host AND key = lookup_key
    WHERE kind = 'image'
    GROUP BY lookup_id, k.host, matched_by
)
SELECT
    lookup_id, CASE matches WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS outcome,
    matched_by, matches, image_id, created, virtual_size
FROM found
LEFT JOIN current_images USING (host, image_id)
