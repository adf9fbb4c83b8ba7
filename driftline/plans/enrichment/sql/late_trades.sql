SELECT msg_id, customer_id, trade_ms, watermark_ms
FROM {{trades_with_watermark}}
WHERE trade_ms <= watermark_ms
