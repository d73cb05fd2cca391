SELECT
    o.host, o.request_id, o.target, outcome, o.error, o.error_code,
    count(text) AS outputs,
    coalesce(string_agg(text, chr(10) ORDER BY seq), '') AS transcript,
    date_sub('millisecond', started_at, ended_at) AS duration_ms
FROM outcomes AS o
LEFT JOIN build_messages AS m ON m.host = o.host AND m.request_id = o.request_id AND ok
WHERE o.op = 'image_build'
GROUP BY ALL
