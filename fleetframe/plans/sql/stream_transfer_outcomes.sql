SELECT host, request_id, op, target, outcome, error, error_seq FROM outcomes WHERE op <> 'image_build'
