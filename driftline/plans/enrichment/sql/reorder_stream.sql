SELECT msg_id, customer_id, trade_ms,
    row_number() OVER (PARTITION BY customer_id ORDER BY trade_ms, msg_id) AS seq_no
FROM trades
WHERE customer_id IS NOT NULL AND trade_ms IS NOT NULL AND NOT EXISTS (
    FROM feed_marks AS mark
    WHERE feed_name = 'trades' AND mark_ms >= trade_ms AND mark.arrived_at < trades.arrived_at
)
