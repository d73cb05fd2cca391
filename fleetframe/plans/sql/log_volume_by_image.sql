SELECT
    image, count(DISTINCT (host, container_id)) FILTER (container_id IS NOT NULL) AS containers, count(*) AS chunks,
    count(*) FILTER (channel = 'stderr') AS stderr_chunks, sum(strlen(text))::BIGINT AS bytes
FROM (SELECT *, container AS target FROM log_chunks)
LEFT JOIN found_containers USING (host, target)
GROUP BY image
