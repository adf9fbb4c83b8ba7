SELECT msg_id, customer_id, update_ms, customer_info
FROM (
    SELECT *, coalesce(update_ms < (SELECT max(watermark_ms) FROM {{watermark_advances}}), false) AS is_below
    FROM {{versions}}
)
QUALIFY NOT is_below OR row_number() OVER (PARTITION BY customer_id, is_below ORDER BY version DESC) = 1
