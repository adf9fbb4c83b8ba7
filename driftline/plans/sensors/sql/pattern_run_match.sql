SELECT arg_min(msg_id, place) AS first_msg_id, arg_max(msg_id, place) AS last_msg_id, sensor_id,
    count(*) AS n_readings, max(reading) AS peak_reading
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY sensor_id ORDER BY place) AS run
    FROM {{numbered_readings}}
    WHERE reading > 900
)
GROUP BY sensor_id, run
HAVING count(*) >= 3
