WITH listed AS (
    SELECT user_id, start_ms, session_id, list(event_ms) AS times
    FROM {{events_with_watermark}}
    WHERE coalesce(watermark_ms < start_ms + 9999, true)
    GROUP BY ALL
), measured AS (
    SELECT user_id, start_ms, coalesce(mapped.session_id, 0) AS session_id,
        coalesce(len(played.times), 0) AS n_playback, coalesce(len(mapped.times), 0) AS n_map,
        [list_min([abs(played_ms - mapped_ms) FOR mapped_ms IN mapped.times]) FOR played_ms IN played.times] AS gaps
    FROM (FROM listed WHERE session_id = 0) AS played
    FULL JOIN (FROM listed WHERE session_id <> 0) AS mapped USING (user_id, start_ms)
)
SELECT * EXCLUDE gaps, list_max(gaps) AS max_distance_ms, list_avg(gaps) AS mean_distance_ms FROM measured
