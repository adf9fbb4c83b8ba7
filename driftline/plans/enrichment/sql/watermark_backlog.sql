SELECT advanced_at, watermark_ms,
    count(*) FILTER (trade_ms <= watermark_ms AND coalesce(trade_ms > previous_ms, true)) AS n_released,
    count(*) FILTER (trade_ms > watermark_ms) AS n_waiting
FROM (SELECT *, lag(watermark_ms) OVER (ORDER BY advanced_at) AS previous_ms FROM {{watermark_advances}})
LEFT JOIN trades ON arrived_at <= advanced_at
GROUP BY ALL
