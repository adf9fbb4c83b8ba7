SELECT sensor_id, (place - 1) // 10 + 1 AS group_no,
    arg_min(msg_id, place) AS first_msg_id, arg_max(msg_id, place) AS last_msg_id,
    min(reading) AS min_reading, max(reading) AS max_reading, TRY_CAST(sum(reading) AS BIGINT) AS reading_sum
FROM {{numbered_readings}}
GROUP BY ALL
HAVING count(*) = 10
