SELECT
    host, image, count(*) AS specs, count(DISTINCT rollout) AS rollouts,
    (SELECT count(DISTINCT t.host) FROM image_tags AS t WHERE t.image = s.image) AS hosts_holding
FROM valid_specs AS s
ANTI JOIN image_tags USING (host, image)
GROUP BY host, image
