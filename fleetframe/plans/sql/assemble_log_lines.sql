WITH placed AS (
    SELECT *, sum(length(text)) OVER (PARTITION BY host, request_id, channel ORDER BY seq) - length(text) AS place
    FROM log_chunks
    WHERE channel IN ('stdout', 'stderr') AND text <> ''
),
streams AS (
    SELECT host, request_id, channel, regexp_extract_all(string_agg(text, '' ORDER BY seq), '[^\n]*\n|[^\n]+') AS cut
    FROM placed
    GROUP BY ALL
),
pieces AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY host, request_id, channel ORDER BY line_no) - length(piece) AS place
    FROM (SELECT * EXCLUDE (cut), generate_subscripts(cut, 1) - 1 AS line_no, unnest(cut) AS piece FROM streams)
)
SELECT
    host, request_id, channel, line_no, container, ts,
    regexp_replace(piece, '\r?\n$', '') AS line, suffix(piece, chr(10)) AS terminated
FROM pieces
ASOF JOIN placed USING (host, request_id, channel, place)
