SELECT msg_id, streamed.customer_id,
    streamed.customer_info AS streamed_info, complete.customer_info AS complete_info
FROM {{enriched_trades_upsert}} AS streamed JOIN {{asof_join}} AS complete USING (msg_id)
WHERE streamed_info IS DISTINCT FROM complete_info
