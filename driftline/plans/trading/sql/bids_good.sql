SELECT msg_id, arrived_at, symbol, quantity, price, CAST(quantity AS FLOAT) * price AS bid_value
FROM {{parsed_lines}}
WHERE feed_name = 'bids' AND bad_field IS NULL
