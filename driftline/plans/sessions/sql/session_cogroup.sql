WITH listed AS (
    SELECT user_id, start_ms, session_id, string_agg(event_ms, ',' ORDER BY event_ms) AS times
    FROM {{windowed_events}}
    GROUP BY ALL
)
SELECT user_id, start_ms, coalesce(mapped.session_id, 0) AS session_id,
    coalesce(played.times, '') AS playback_times, coalesce(mapped.times, '') AS map_times
FROM (FROM listed WHERE session_id = 0) AS played
FULL JOIN (FROM listed WHERE session_id <> 0) AS mapped USING (user_id, start_ms)
