SELECT msg_id, sensor_id, CAST(count(*) OVER last_ten AS INTEGER) AS n_readings,
    array_to_string(list(reading) OVER last_ten, ',') AS readings, avg(reading) OVER last_ten AS mean_reading
FROM {{numbered_readings}}
WINDOW last_ten AS (PARTITION BY sensor_id ORDER BY place ROWS 9 PRECEDING)
