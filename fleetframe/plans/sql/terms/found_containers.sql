-- The container that a call's target stands for, if exactly one answers to it.
WITH candidates AS (
    SELECT
        host, target, container_id, image,
        CASE
            WHEN target = container_id THEN 1
            WHEN regexp_replace(target, '^/', '') = name THEN 2
            WHEN target = container_id[:12] THEN 3
        END AS level
    FROM (SELECT DISTINCT host, target FROM captures)
    JOIN current_inspections USING (host)
    QUALIFY level = min(level) OVER (PARTITION BY host, target)
)
SELECT host, target, container_id, image FROM candidates QUALIFY count(*) OVER (PARTITION BY host, target) = 1
