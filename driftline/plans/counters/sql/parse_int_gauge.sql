SELECT msg_id, tick_text,
    CASE WHEN regexp_full_match(tick_text, '[+-]?[0-9]+') THEN TRY_CAST(tick_text AS INTEGER) END AS tick
FROM counter_ticks
