SELECT timeout_ms, count(msg_id) AS n_intervals, count(*) FILTER (alerted) AS n_alerts,
    count(DISTINCT entity_id) FILTER (alerted) AS n_entities
FROM (SELECT CAST(unnest([250, 500, 1000, 2000, 5000]) AS BIGINT) AS timeout_ms)
LEFT JOIN {{intervals_by_timeout}} USING (timeout_ms)
GROUP BY ALL
