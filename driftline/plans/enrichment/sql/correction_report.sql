SELECT date_trunc('minute', arrived_at) AS minute_start,
    count(*) AS n_trades, count(wait_ms) AS n_corrected, avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM (
    SELECT arrived_at,
        CASE
            WHEN final_info IS DISTINCT FROM early_info THEN (epoch_us(final.arrived_at) - epoch_us(arrived_at)) // 1000
        END AS wait_ms
    FROM {{early_and_final_answers}}
)
GROUP BY ALL
