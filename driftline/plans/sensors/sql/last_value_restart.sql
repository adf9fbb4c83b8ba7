SELECT sensor_id, last_reading, last_msg_id FROM {{last_value_merge}}
