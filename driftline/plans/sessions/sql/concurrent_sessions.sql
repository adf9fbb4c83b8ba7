SELECT start_ms,
    count(*) FILTER (plays) AS n_viewers, CAST(sum(sessions) AS BIGINT) AS n_sessions,
    count(*) FILTER (sessions > 1) AS n_multi_session, count(*) FILTER (plays AND sessions = 0) AS n_unmapped
FROM (
    SELECT start_ms, bool_or(session_id = 0) AS plays, count(DISTINCT nullif(session_id, 0)) AS sessions
    FROM {{windowed_events}}
    GROUP BY start_ms, user_id
)
GROUP BY ALL
