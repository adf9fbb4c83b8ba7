SELECT sensor_id, reading AS last_reading,
    CASE WHEN is_upgraded THEN lag(reading) OVER in_order END AS previous_reading,
    count(*) FILTER (is_upgraded) OVER in_order AS n_since_upgrade,
    bool_or(NOT is_upgraded) OVER in_order AS migrated
FROM (SELECT *, arrived_at >= TIMESTAMPTZ '2025-03-11 00:00:00+00' AS is_upgraded FROM observations)
WHERE sensor_id IS NOT NULL
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY arrived_at, msg_id)
QUALIFY lead(msg_id) OVER in_order IS NULL
