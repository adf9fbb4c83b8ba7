SELECT unnest(['trades', 'customer_updates', 'playback_events', 'map_events']) AS feed_name
