WITH advances AS (
    SELECT feed_name, highest, min(arrived_at) AS advanced_at, epoch_us(advanced_at) // 1000 AS advanced_ms
    FROM (SELECT *, max(mark_ms) OVER (PARTITION BY feed_name ORDER BY arrived_at) AS highest FROM feed_marks)
    GROUP BY feed_name, highest
), pace AS (
    SELECT feed_name, count(*) AS n_advances, max(stall_ms) AS longest_stall_ms,
        avg(advanced_ms - highest) AS mean_lag_ms
    FROM (
        SELECT *, advanced_ms - lag(advanced_ms) OVER (PARTITION BY feed_name ORDER BY highest) AS stall_ms
        FROM advances
    )
    GROUP BY ALL
), breaches AS (
    SELECT event.feed_name, count(*) AS n_rows, count(*) FILTER (event_ms <= highest) AS n_late,
        max(highest - event_ms) FILTER (event_ms <= highest) AS worst_breach_ms
    FROM {{timed_events}} AS event
    ASOF LEFT JOIN advances ON event.feed_name = advances.feed_name AND arrived_at > advanced_at
    GROUP BY ALL
)
SELECT feed_name, coalesce(n_advances, 0) AS n_advances, longest_stall_ms, mean_lag_ms,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_late, 0) AS n_late, worst_breach_ms
FROM {{timed_feeds}} LEFT JOIN pace USING (feed_name) LEFT JOIN breaches USING (feed_name)
