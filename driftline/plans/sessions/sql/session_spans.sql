WITH usable AS {{windowed_events}}, spans AS (
    SELECT user_id, session_id, min(start_ms) AS start_ms, max(start_ms) + 10000 AS end_ms, count(*) AS n_map
    FROM (
        SELECT *, start_ms - 10000 * dense_rank() OVER (PARTITION BY user_id, session_id ORDER BY start_ms) AS run
        FROM usable
        WHERE session_id <> 0
    )
    GROUP BY user_id, session_id, run
)
SELECT spans.*, count(played.event_ms) AS n_playback
FROM spans LEFT JOIN (FROM usable WHERE session_id = 0) AS played
    ON played.user_id = spans.user_id AND played.event_ms >= spans.start_ms AND played.event_ms < spans.end_ms
GROUP BY ALL
