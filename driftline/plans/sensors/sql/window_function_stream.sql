WITH grouped AS (
    SELECT msg_id, sensor_id, (place - 1) // 10 + 1 AS group_no, CAST((place - 1) % 10 + 1 AS INT) AS place, reading
    FROM {{numbered_readings}}
)
SELECT *, median(CAST(reading AS DOUBLE)) OVER ten AS median_reading
FROM grouped
WINDOW ten AS (PARTITION BY sensor_id, group_no)
QUALIFY count(*) OVER ten = 10 AND abs(reading - median_reading) > 200
