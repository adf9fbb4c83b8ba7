WITH numbered AS {{numbered_readings}}
SELECT high.msg_id, high.sensor_id,
    CASE WHEN count(normal.msg_id) > 0 THEN 'matched' ELSE 'timeout' END AS outcome,
    arg_min(normal.msg_id, normal.place) AS second_msg_id,
    coalesce(min(normal.arrived_at), high.arrived_at + INTERVAL 5 SECOND) AS ended_at
FROM (FROM numbered WHERE reading > 900) AS high
LEFT JOIN (FROM numbered WHERE reading <= 900) AS normal
    ON normal.sensor_id = high.sensor_id
    AND normal.place > high.place
    AND normal.arrived_at < high.arrived_at + INTERVAL 5 SECOND
GROUP BY high.msg_id, high.sensor_id, high.arrived_at
