SELECT msg_id, feed_name, tick, max(tick) OVER earlier AS highest_before
FROM {{numbers}}
WINDOW earlier AS (
    PARTITION BY feed_name ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY tick < highest_before
