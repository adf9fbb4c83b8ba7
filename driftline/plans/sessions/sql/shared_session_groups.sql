WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, session_id FROM map_events WHERE user_id IS NOT NULL AND session_id <> 0
), reachable AS (
    SELECT user_id, user_id AS other_id FROM holders
    UNION
    SELECT reachable.user_id, far.user_id
    FROM reachable
    JOIN holders AS near ON near.user_id = reachable.other_id
    JOIN holders AS far USING (session_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
