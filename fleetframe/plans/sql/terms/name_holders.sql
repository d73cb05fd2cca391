-- The container that each bare name leads to.
SELECT DISTINCT ON (host, name) host, name, container_id AS holder_id
FROM current_inspections
ORDER BY created DESC, container_id DESC
