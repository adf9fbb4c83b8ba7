-- Without decay a position line starts afresh, so the recursion walks all lots side by side.
WITH RECURSIVE in_lots AS (
    SELECT *,
        count(*) FILTER (feed_name = 'positions') OVER by_symbol AS lot,
        row_number() OVER by_symbol AS place
    FROM {{parsed_lines}}
    WHERE bad_field IS NULL
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY epoch_us(arrived_at) // 1000, feed_name = 'bids', msg_id)
), walk AS (
    SELECT symbol, lot, place, quantity AS held, price + CAST(0.1 AS FLOAT) AS ask, false AS traded
    FROM in_lots
    WHERE feed_name = 'positions'
    UNION ALL
    SELECT symbol, lot, place,
        CASE WHEN fits THEN held - quantity ELSE held END,
        CASE WHEN fits THEN price + CAST(0.1 AS FLOAT) ELSE ask END,
        fits
    FROM (
        SELECT bid.*, walk.held, walk.ask,
            walk.held >= bid.quantity AND bid.price >= walk.ask AND NOT isnan(bid.price) AS fits
        FROM walk
        JOIN in_lots AS bid ON bid.symbol = walk.symbol AND bid.lot = walk.lot AND bid.place = walk.place + 1
        WHERE NOT (walk.traded AND walk.held = 0)
    )
)
SELECT msg_id, arrived_at, symbol, quantity, price
FROM walk JOIN in_lots USING (symbol, place)
WHERE traded
