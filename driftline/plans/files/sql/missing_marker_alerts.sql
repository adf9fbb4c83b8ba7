SELECT rel_path, created_at, created_at + INTERVAL 60 SECOND AS deadline
FROM folder_entries AS file
WHERE NOT is_dir AND NOT ends_with(rel_path, '.done') AND NOT EXISTS (
    FROM folder_entries AS marker
    WHERE NOT marker.is_dir
        AND marker.rel_path = file.rel_path || '.done'
        AND marker.created_at < file.created_at + INTERVAL 60 SECOND
)
