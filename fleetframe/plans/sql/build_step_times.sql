WITH steps AS (
    SELECT
        host, request_id, seq,
        regexp_extract(text, '(?s)^Step \d+ : (.+)', 1) AS instruction,
        lead(seq, 1, 9223372036854775807) OVER build AS next_seq,
        greatest(date_sub('millisecond', ts, lead(ts, 1, ended_at) OVER build), 0) AS ms
    FROM build_messages
    JOIN requests USING (host, request_id)
    WHERE instruction <> ''
    WINDOW build AS (PARTITION BY host, request_id ORDER BY seq)
),
marks AS (
    SELECT host, request_id, seq, 'cached' AS mark FROM build_messages WHERE text = '=> cached'
    UNION ALL
    SELECT host, request_id, seq, 'failed' FROM faults
),
marked AS (
    SELECT s.*, list(mark) AS marks
    FROM steps AS s
    LEFT JOIN marks AS m ON m.host = s.host AND m.request_id = s.request_id AND m.seq BETWEEN s.seq AND next_seq - 1
    GROUP BY ALL
)
SELECT
    instruction, count(*) AS runs,
    count(*) FILTER (list_contains(marks, 'cached')) AS cached,
    count(*) FILTER (list_contains(marks, 'failed')) AS failed,
    sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms
FROM marked
GROUP BY ALL
