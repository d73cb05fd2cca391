SELECT * FROM log_chunks
