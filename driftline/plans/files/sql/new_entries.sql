FROM folder_entries WHERE created_at >= TIMESTAMPTZ '2025-03-10 21:00:00+00' AND NOT contains(rel_path, '/')
