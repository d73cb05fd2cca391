SELECT
    host, request_id, op, target, http_status, started_at,
    CASE
        WHEN ok THEN 'ok'
        WHEN op = 'ping' THEN 'server_error'
        WHEN http_status = 304 AND op = 'container_stop' THEN 'already_stopped'
        WHEN http_status = 404 AND op SIMILAR TO 'container_(inspect|start|stop|restart|remove|logs)'
            THEN 'container_not_found'
        WHEN http_status = 404 AND op SIMILAR TO 'container_create|image_(get|push|tag|remove)' THEN 'image_not_found'
        WHEN http_status = 500 THEN 'server_error'
        ELSE 'unknown_response'
    END AS outcome
FROM requests
