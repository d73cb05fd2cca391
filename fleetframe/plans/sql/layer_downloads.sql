WITH downloads AS (
    SELECT DISTINCT ON (host, request_id, layer_id)
        host, layer_id, current_bytes, if(image IS NULL, '(invalid)', coalesce(registry, '(default)')) AS source
    FROM transfer_messages
    LEFT JOIN valid_names ON written = target
    WHERE op = 'image_pull' AND kind = 'progress'
    ORDER BY seq DESC
),
per_host AS (
    SELECT source, layer_id, host, count(*) AS times, sum(current_bytes) AS fetched, max(current_bytes) AS needed
    FROM downloads
    GROUP BY ALL
)
SELECT
    source AS registry, layer_id, sum(times)::BIGINT AS downloads, count(*) AS hosts, sum(fetched)::BIGINT AS bytes,
    bytes - sum(needed)::BIGINT AS refetched_bytes, bytes - max(needed) AS cacheable_bytes
FROM per_host
GROUP BY source, layer_id
