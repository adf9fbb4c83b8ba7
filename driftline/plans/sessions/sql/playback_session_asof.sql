SELECT played.user_id, played.event_ms,
    CASE WHEN played.event_ms - mapped.event_ms < 10000 THEN mapped.session_id END AS session_id,
    CASE WHEN played.event_ms - mapped.event_ms < 10000 THEN mapped.event_ms END AS mapped_ms
FROM playback_events AS played
ASOF LEFT JOIN (
    SELECT user_id, event_ms, max(session_id) AS session_id
    FROM {{windowed_events}}
    WHERE session_id <> 0
    GROUP BY ALL
) AS mapped ON played.user_id = mapped.user_id AND played.event_ms >= mapped.event_ms
