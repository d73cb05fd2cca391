SELECT * FROM log_chunks WHERE channel IN ('stdout', 'stderr') AND ts >= TIMESTAMP '2025-03-05'
