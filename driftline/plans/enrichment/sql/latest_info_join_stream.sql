SELECT msg_id, customer_id, known.ms AS update_ms,
    CASE WHEN known IS NULL THEN 'No customer info available' ELSE known.info END AS customer_info
FROM (
    SELECT t.msg_id, t.customer_id, max(u.version) AS known
    FROM trades AS t
    LEFT JOIN {{versions}} AS u ON u.customer_id = t.customer_id AND u.arrived_at <= t.arrived_at
    GROUP BY ALL
)
