SELECT host, request_id, op, target, outcome, error, error_seq, chunks, started_at, ended_at
FROM outcomes
WHERE op <> 'image_build'
