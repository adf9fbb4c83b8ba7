SELECT msg_id, trade_ms, customer_id, trade_info, arrived_at
FROM trades
WINDOW copies AS (PARTITION BY trade_ms, customer_id, trade_info ORDER BY arrived_at, msg_id)
QUALIFY coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER copies >= 600000000, true)
