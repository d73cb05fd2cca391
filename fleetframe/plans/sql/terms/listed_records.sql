-- The valid elements of all container and image lists; of those with one id in a list, the last.
SELECT records.*, doc ->> 'Id' AS id
FROM records
JOIN valid_documents USING (doc)
WHERE op = kind || '_list'
QUALIFY pos = max(pos) OVER (PARTITION BY host, request_id, seq, id)
