-- The usable updates, each with a value by which the newest is the greatest.
SELECT *, {'ms': update_ms, 'arrived_at': arrived_at, 'msg_id': msg_id, 'info': customer_info} AS version
FROM customer_updates
WHERE customer_id IS NOT NULL AND update_ms IS NOT NULL
