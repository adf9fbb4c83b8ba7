SELECT entity_id, min(anchor_at) AS started_at, count(*) AS n_alerts, recovered_at
FROM (
    SELECT *,
        min(anchor_at) FILTER (NOT alerted) OVER (PARTITION BY entity_id ORDER BY anchor_at DESC) AS recovered_at
    FROM {{absence_intervals}}
)
WHERE alerted
GROUP BY ALL
