-- From each opening event the recursion jumps to the first event at or after its deadline.
WITH RECURSIVE numbered AS (
    SELECT *, epoch_us(arrived_at) AS micros,
        row_number() OVER (PARTITION BY entity_id ORDER BY arrived_at, msg_id) AS place,
        count(*) OVER (PARTITION BY entity_id) AS n_places
    FROM watched_events
    WHERE entity_id IS NOT NULL
), jumps AS MATERIALIZED (
    SELECT event.*, coalesce(later.place, event.n_places + 1) AS next_place
    FROM (SELECT *, CAST(unnest([250, 500, 1000, 2000, 5000]) AS BIGINT) AS timeout_ms FROM numbered) AS event
    ASOF LEFT JOIN (SELECT entity_id, micros, min(place) AS place FROM numbered GROUP BY ALL) AS later
        ON event.entity_id = later.entity_id AND event.micros + 1000 * event.timeout_ms <= later.micros
), openers AS (
    FROM jumps WHERE place = 1
    UNION ALL
    SELECT jumps.*
    FROM openers JOIN jumps
        ON jumps.entity_id = openers.entity_id
        AND jumps.timeout_ms = openers.timeout_ms
        AND jumps.place = openers.next_place
)
SELECT timeout_ms, msg_id, entity_id, arrived_at AS anchor_at, next_place - place AS n_events, n_events = 1 AS alerted
FROM openers
