SELECT rel_path AS entry_name, created_at FROM {{new_entries}}
