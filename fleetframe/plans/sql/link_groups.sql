WITH RECURSIVE ties AS (
    SELECT host, unnest([container_id, holder_id]) AS member, unnest([holder_id, container_id]) AS other
    FROM mentions
    WHERE holder_id IS NOT NULL
),
reached AS (
    SELECT host, container_id, container_id AS member FROM current_inspections
    UNION
    SELECT host, container_id, other FROM reached JOIN ties USING (host, member)
)
SELECT host, container_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
