SELECT feed_name, highest - 10001 AS mark_ms, min(period_end) AS arrived_at
FROM (
    SELECT feed_name, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS period_end,
        max(least(event_ms, epoch_us(arrived_at) // 1000)) OVER (PARTITION BY feed_name ORDER BY period_end) AS highest
    FROM {{timed_events}}
)
GROUP BY feed_name, highest
