SELECT msg_id, entity_id, anchor_at, anchor_at + INTERVAL 1 SECOND AS deadline
FROM {{absence_intervals}}
WHERE alerted
