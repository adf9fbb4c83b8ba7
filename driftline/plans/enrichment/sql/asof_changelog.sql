WITH answers AS {{early_and_final_answers}}
SELECT msg_id, 'early' AS phase, trade_ms, customer_id, trade_info, early_info AS customer_info FROM answers
UNION ALL
SELECT msg_id, 'corrected', trade_ms, customer_id, trade_info, final_info FROM answers
WHERE final_info IS DISTINCT FROM early_info
