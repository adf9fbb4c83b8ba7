-- The instants at which the watermark of trades and customer updates appears or rises.
WITH highest AS (
    SELECT DISTINCT arrived_at,
        max(mark_ms) FILTER (feed_name = 'trades') OVER (ORDER BY arrived_at) AS of_trades,
        max(mark_ms) FILTER (feed_name = 'customer_updates') OVER (ORDER BY arrived_at) AS of_updates
    FROM feed_marks
)
SELECT min(arrived_at) AS advanced_at, least(of_trades, of_updates) AS watermark_ms
FROM highest
WHERE of_trades IS NOT NULL AND of_updates IS NOT NULL
GROUP BY ALL
