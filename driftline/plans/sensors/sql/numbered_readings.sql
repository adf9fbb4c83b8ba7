SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id) AS place
FROM observations
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
