WITH counted AS (
    SELECT user_id, start_ms, session_id, count(*) AS n, count(*) FILTER (watermark_ms >= start_ms + 9999) AS late
    FROM {{events_with_watermark}}
    WHERE coalesce(watermark_ms < start_ms + 309999, true)
    GROUP BY user_id, start_ms, session_id
)
SELECT user_id, start_ms, coalesce(mapped.session_id, 0) AS session_id,
    coalesce(played.n, 0) AS n_playback, coalesce(mapped.n, 0) AS n_map,
    coalesce(played.late, 0) + coalesce(mapped.late, 0) AS n_late
FROM (FROM counted WHERE session_id = 0) AS played
FULL JOIN (FROM counted WHERE session_id <> 0) AS mapped USING (user_id, start_ms)
