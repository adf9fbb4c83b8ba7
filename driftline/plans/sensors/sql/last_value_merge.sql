SELECT sensor_id, reading AS last_reading, msg_id AS last_msg_id, arrived_at AS last_seen_at
FROM observations
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at DESC, msg_id DESC) = 1
