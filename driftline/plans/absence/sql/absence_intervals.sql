SELECT * EXCLUDE (timeout_ms) FROM {{intervals_by_timeout}} WHERE timeout_ms = 1000
