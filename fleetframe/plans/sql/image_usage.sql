SELECT
    image, count(*) AS containers, count(*) FILTER (up) AS running, count(DISTINCT host) AS hosts,
    sum(len([p FOR p IN port_rows IF p.binding IS NOT NULL]))::BIGINT AS published_bindings
FROM current_containers
GROUP BY image
