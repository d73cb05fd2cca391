-- The distinct canonical tags of current images.
SELECT DISTINCT host, image_id, image, name_without_tag, tag
FROM (SELECT host, image_id, unnest(doc ->> '$.RepoTags[*]') AS written FROM current_images)
JOIN valid_names USING (written)
WHERE image <> '<none>:<none>'
