SELECT customer_id, update_ms AS valid_from_ms,
    lead(update_ms) OVER (PARTITION BY customer_id ORDER BY update_ms) AS valid_to_ms,
    max(version).info AS customer_info
FROM {{versions}}
GROUP BY customer_id, update_ms
