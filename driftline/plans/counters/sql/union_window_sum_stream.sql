SELECT tick AS start_ms, count(*) AS n_rows, TRY_CAST(sum(tick) AS BIGINT) AS total
FROM (FROM {{numbers}} QUALIFY tick = max(tick) OVER (ORDER BY arrived_at, msg_id))
GROUP BY ALL
