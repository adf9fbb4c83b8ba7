WITH highest AS (
    SELECT DISTINCT arrived_at,
        max(mark_ms) FILTER (feed_name = 'playback_events') OVER (ORDER BY arrived_at) AS of_playback,
        max(mark_ms) FILTER (feed_name = 'map_events') OVER (ORDER BY arrived_at) AS of_maps
    FROM feed_marks
)
SELECT event.*,
    CASE WHEN of_playback IS NOT NULL AND of_maps IS NOT NULL THEN least(of_playback, of_maps) END AS watermark_ms
FROM {{windowed_events}} AS event ASOF LEFT JOIN highest ON event.arrived_at > highest.arrived_at
