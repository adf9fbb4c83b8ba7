FROM (
    SELECT 'trades' AS feed_name, arrived_at, trade_ms AS event_ms FROM trades
    UNION ALL SELECT 'customer_updates', arrived_at, update_ms FROM customer_updates
    UNION ALL SELECT 'playback_events', arrived_at, event_ms FROM playback_events
    UNION ALL SELECT 'map_events', arrived_at, event_ms FROM map_events
)
WHERE event_ms IS NOT NULL
