WITH lags AS (
    SELECT feed_name, CAST(max(event_ms) OVER earlier AS HUGEINT) - event_ms AS lag_ms
    FROM {{timed_events}}
    WINDOW earlier AS (
        PARTITION BY feed_name ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), settings AS (
    SELECT feed_name, CAST(unnest([0, 1000, 10000, 60000, 600000]) AS BIGINT) AS bound_ms FROM {{timed_feeds}}
)
SELECT settings.feed_name, bound_ms, count(lags.feed_name) AS n_rows, count(*) FILTER (lag_ms > bound_ms) AS n_late
FROM settings LEFT JOIN lags ON lags.feed_name = settings.feed_name
GROUP BY settings.feed_name, bound_ms
