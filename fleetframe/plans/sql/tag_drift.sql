SELECT
    image, image_id, count(*) AS hosts, max(i.created) AS created,
    row_number() OVER (PARTITION BY image ORDER BY max(i.created) DESC, image_id DESC) = 1 AS is_newest,
    count(*) / sum(count(*)) OVER (PARTITION BY image) AS share
FROM image_tags
JOIN current_images AS i USING (host, image_id)
GROUP BY image, image_id
QUALIFY count(*) OVER (PARTITION BY image) > 1
