-- The usable events of both feeds with their window. Playback has session 0.
SELECT *, event_ms - (event_ms % 10000 + 10000) % 10000 AS start_ms
FROM (
    SELECT user_id, event_ms, CAST(0 AS BIGINT) AS session_id, arrived_at FROM playback_events
    UNION ALL
    SELECT user_id, event_ms, session_id, arrived_at FROM map_events WHERE session_id <> 0
)
WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
