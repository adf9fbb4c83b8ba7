SELECT tick - (tick % 1000 + 1000) % 1000 AS start_ms, count(*) AS n_rows, TRY_CAST(sum(tick) AS BIGINT) AS total
FROM {{numbers}}
GROUP BY ALL
