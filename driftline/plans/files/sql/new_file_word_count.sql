SELECT word, count(*) AS n_occurrences, count(DISTINCT rel_path) AS n_files, min(created_at) AS first_seen_at
FROM (
    SELECT *, unnest(regexp_extract_all(lower(replace(file_text, 'İ', 'i' || chr(775))), '\w+')) AS word
    FROM folder_entries
    WHERE NOT is_dir
)
GROUP BY ALL
