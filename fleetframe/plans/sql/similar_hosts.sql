WITH held AS (
    SELECT host, list(DISTINCT image) AS tags FROM image_tags GROUP BY host
)
SELECT
    a.host AS host_a, b.host AS host_b, len(list_intersect(a.tags, b.tags)) AS shared_tags,
    shared_tags / (len(a.tags) + len(b.tags) - shared_tags) AS similarity
FROM held AS a
JOIN held AS b ON a.host < b.host
WHERE similarity >= 0.5
