SELECT msg_id, row_number() OVER (ORDER BY arrived_at, msg_id) AS seq_no,
    array_to_string(list(reading) OVER (ORDER BY arrived_at, msg_id ROWS 9 PRECEDING), ',') AS readings
FROM observations
WHERE reading IS NOT NULL
