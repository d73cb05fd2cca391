SELECT
    channel, text.regexp_replace('^[\x00- ]+|[\x00- ]+$', '', 'g').regexp_replace('\d+', '#', 'g') AS pattern,
    count(*) AS chunks, (sum(count(*)) OVER (PARTITION BY channel))::BIGINT AS channel_chunks
FROM log_chunks
WHERE channel IN ('stdout', 'stderr') AND pattern <> ''
GROUP BY channel, pattern
QUALIFY chunks * 100 >= channel_chunks
