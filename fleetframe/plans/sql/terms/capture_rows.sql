-- Every capture row once, with its times in UTC and whether it is a success.
SELECT DISTINCT
    * REPLACE (ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at),
    CASE
        WHEN op IN ('container_logs', 'image_pull', 'image_push', 'image_build') THEN http_status = 200 AND chunked
        WHEN op IN ('container_list', 'container_inspect', 'image_list', 'image_get', 'image_remove', 'ping')
            THEN http_status = 200
        WHEN op IN ('container_create', 'image_tag') THEN http_status = 201
        WHEN op IN ('container_start', 'container_stop', 'container_restart', 'container_remove')
            THEN http_status = 204
        ELSE false
    END AS ok
FROM captures
