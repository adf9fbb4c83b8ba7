SELECT msg_id, symbol, arrived_at, arrived_at + INTERVAL 10 SECOND AS deadline
FROM {{positions_good}} AS offer
WHERE NOT EXISTS (
    FROM {{bids_good}} AS bid
    WHERE bid.symbol = offer.symbol
        AND bid.arrived_at >= offer.arrived_at
        AND bid.arrived_at < offer.arrived_at + INTERVAL 10 SECOND
)
