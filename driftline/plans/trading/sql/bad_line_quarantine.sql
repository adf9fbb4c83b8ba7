SELECT feed_name, msg_id, raw_line, bad_field,
    CASE WHEN n_fields < bad_field THEN 'missing' ELSE 'malformed' END AS problem
FROM {{parsed_lines}}
WHERE bad_field IS NOT NULL
