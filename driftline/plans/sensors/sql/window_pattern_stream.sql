SELECT sensor_id, group_no, last_msg_id, reading_sum, 'matched' AS outcome
FROM {{count_window_tumbling}}
WHERE reading_sum > 7000
