SELECT msg_id, arrived_at, symbol, quantity,
    price AS buy_price, price AS ask_price, price AS trade_price, CAST(0 AS FLOAT) AS profit,
    CASE
        WHEN expiry = 0 THEN 0
        ELSE CAST((3 * half + epoch_us(arrived_at) // 1000 + expiry) % (2 * half) - half AS BIGINT)
    END AS expiration_ms,
    CAST(quantity AS FLOAT) * price AS position_value
FROM (SELECT *, CAST(1 AS HUGEINT) << 63 AS half FROM {{parsed_lines}})
WHERE feed_name = 'positions' AND bad_field IS NULL
