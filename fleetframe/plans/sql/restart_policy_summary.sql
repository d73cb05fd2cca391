SELECT
    host, replace(coalesce(nullif(host_config ->> '$.RestartPolicy.Name', ''), 'never'), '-', '_') AS restart_policy,
    count(*) AS containers, count(*) FILTER (running) AS running,
    max(if(restart_policy = 'on_failure', host_config ->> '$.RestartPolicy.MaximumRetryCount', NULL)::INTEGER)
        AS max_retries
FROM current_inspections
GROUP BY host, restart_policy
