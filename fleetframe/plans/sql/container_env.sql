SELECT
    host, container_id, split_part(entry, '=', 1) AS env_key,
    arg_max(regexp_replace(entry, '^[^=]*=?', ''), place) AS env_value, count(*)::INTEGER AS entries
FROM current_inspections, unnest(doc ->> '$.Config.Env[*]') WITH ORDINALITY AS env (entry, place)
GROUP BY ALL
