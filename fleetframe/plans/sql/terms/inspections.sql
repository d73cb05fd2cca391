-- Every valid inspection.
SELECT
    host, request_id, seq, ts, doc, image,
    doc ->> 'Id' AS container_id,
    doc ->> 'Image' AS image_id,
    regexp_replace(doc ->> 'Name', '^/', '') AS name,
    doc -> 'HostConfig' AS host_config,
    (doc ->> '$.State.Running')::BOOLEAN AS running,
    (doc ->> '$.State.ExitCode')::INTEGER AS exit_code,
    creation.instant AS created,
    start.instant AS started_at,
    finish.instant AS finished_at
FROM records
JOIN valid_documents USING (doc)
JOIN valid_names ON valid_names.written = (doc ->> '$.Config.Image')
JOIN api_times AS creation ON creation.written = (doc ->> 'Created')
LEFT JOIN api_times AS start ON start.written = (doc ->> '$.State.StartedAt')
LEFT JOIN api_times AS finish ON finish.written = (doc ->> '$.State.FinishedAt')
WHERE op = 'container_inspect' AND kind = 'inspection'
