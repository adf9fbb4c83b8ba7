SELECT msg_id, CAST(least(seq_no, 10) AS INTEGER) AS n_readings, readings FROM {{count_window_global}}
