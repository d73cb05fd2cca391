WITH named AS (
    SELECT outcomes.*, image FROM outcomes LEFT JOIN valid_names ON written = target
)
SELECT DISTINCT ON (push.host, push.request_id)
    push.host, push.request_id, push.image, push.outcome, push.started_at AS pushed_at,
    build.request_id AS build_request_id, build.ended_at AS built_at,
    (epoch_us(pushed_at) - epoch_us(built_at)) // 1000 AS age_ms
FROM named AS push
LEFT JOIN named AS build
    ON build.host = push.host AND build.image = push.image AND build.ended_at <= push.started_at
    AND build.op = 'image_build' AND build.outcome = 'succeeded'
WHERE push.op = 'image_push'
ORDER BY built_at DESC, build_request_id DESC
