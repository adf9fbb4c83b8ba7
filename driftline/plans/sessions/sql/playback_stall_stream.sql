WITH instants AS (
    SELECT user_id, event_ms, count(*) AS n
    FROM playback_events AS played
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL AND NOT EXISTS (
        FROM feed_marks AS mark
        WHERE feed_name = 'playback_events' AND mark_ms >= event_ms AND mark.arrived_at < played.arrived_at
    )
    GROUP BY ALL
), gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS gap FROM instants
), runs AS (
    SELECT *, count(*) FILTER (gap >= 5000) OVER (PARTITION BY user_id ORDER BY event_ms) AS run FROM gaps
)
SELECT user_id, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
    CAST(sum(n) AS BIGINT) AS n_events, max(event_ms) + 5000 AS stalled_ms
FROM runs
GROUP BY user_id, run
