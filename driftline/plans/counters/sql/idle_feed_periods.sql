WITH pauses AS (
    SELECT feed_name, arrived_at AS silent_from,
        coalesce(
            lead(arrived_at) OVER (PARTITION BY feed_name ORDER BY arrived_at), max(arrived_at) OVER ()
        ) AS silent_until
    FROM counter_ticks
)
SELECT pauses.*, count(other.msg_id) AS n_other_rows
FROM (FROM pauses WHERE silent_until > silent_from + INTERVAL 60 SECOND) AS pauses
LEFT JOIN counter_ticks AS other
    ON other.arrived_at > silent_from AND other.arrived_at < silent_until AND other.feed_name <> pauses.feed_name
GROUP BY ALL
