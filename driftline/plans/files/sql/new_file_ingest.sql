SELECT rel_path, line_no, line_text
FROM (
    SELECT rel_path, len(pieces) AS n_pieces, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line_text
    FROM (
        SELECT rel_path, string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS pieces
        FROM {{new_entries}}
        WHERE NOT is_dir
    )
)
WHERE line_no < n_pieces OR line_text <> ''
