SELECT t.msg_id, t.trade_ms, t.customer_id, t.trade_info, u.update_ms,
    CASE WHEN u.update_ms IS NULL THEN 'No customer info available' ELSE u.version.info END AS customer_info
FROM trades AS t
ASOF LEFT JOIN (SELECT customer_id, update_ms, max(version) AS version FROM {{versions}} GROUP BY ALL) AS u
    ON t.customer_id = u.customer_id AND t.trade_ms >= u.update_ms
