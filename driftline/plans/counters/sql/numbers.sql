SELECT *, TRY_CAST(tick_text AS BIGINT) AS tick
FROM counter_ticks
WHERE regexp_full_match(tick_text, '[+-]?[0-9]+') AND tick IS NOT NULL
