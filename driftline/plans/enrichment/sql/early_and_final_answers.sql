-- Each trade beside all of its customer's earlier updates, of which the newest is picked.
SELECT *,
    CASE WHEN early IS NULL THEN 'No customer info available' ELSE early.info END AS early_info,
    CASE WHEN final IS NULL THEN 'No customer info available' ELSE final.info END AS final_info
FROM (
    SELECT t.*, max(u.version) FILTER (u.arrived_at <= t.arrived_at) AS early, max(u.version) AS final
    FROM trades AS t
    LEFT JOIN {{versions}} AS u ON u.customer_id = t.customer_id AND u.update_ms <= t.trade_ms
    GROUP BY ALL
)
