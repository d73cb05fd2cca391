WITH placed AS (
    SELECT
        host, doc ->> '$.Node.ID' AS node_id, running AS runs,
        first_value(doc -> 'Node') OVER (PARTITION BY host,
        node_id ORDER BY ts DESC, request_id DESC, seq DESC) AS node,
        coalesce((host_config ->> 'Memory')::BIGINT, 0) AS memory,
        coalesce((host_config ->> 'CpuShares')::BIGINT, 0) AS shares
    FROM current_inspections
    WHERE node_id IS NOT NULL
)
SELECT
    host, node_id, node ->> 'Name' AS node_name,
    (node ->> 'Memory')::BIGINT AS node_memory, (node ->> 'Cpus')::BIGINT AS node_cpus,
    count(*) FILTER (runs) AS running,
    sum(if(runs, memory, 0))::BIGINT AS memory_limit, sum(if(runs, shares, 0))::BIGINT AS cpu_shares,
    count(*) FILTER (runs AND memory = 0) AS memory_unset, count(*) FILTER (runs AND shares = 0) AS cpu_unset,
    memory_limit / nullif(node_memory, 0) AS memory_ratio
FROM placed
GROUP BY host, node_id, node
