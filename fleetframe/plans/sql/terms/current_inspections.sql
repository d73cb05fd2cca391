-- The newest valid inspection of every container.
SELECT DISTINCT ON (host, container_id) * FROM inspections ORDER BY ts DESC, request_id DESC, seq DESC
