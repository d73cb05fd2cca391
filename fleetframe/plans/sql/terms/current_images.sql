-- The images of each host's newest list.
SELECT
    host, id AS image_id, doc, doc ->> 'ParentId' AS parent_id,
    epoch_ms((doc ->> 'Created')::BIGINT * 1000) AS created,
    (doc ->> 'Size')::BIGINT AS size,
    (doc ->> 'VirtualSize')::BIGINT AS virtual_size
FROM listed_records
JOIN newest_lists USING (host, request_id, seq)
WHERE op = 'image_list'
