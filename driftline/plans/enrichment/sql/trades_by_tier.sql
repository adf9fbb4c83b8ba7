SELECT trade_ms - (trade_ms % 3600000 + 3600000) % 3600000 AS start_ms,
    CASE
        WHEN starts_with(customer_info, 'tier=') THEN split_part(customer_info, ';', 1)[6:] ELSE 'unknown'
    END AS tier,
    count(*) AS n_trades, count(DISTINCT customer_id) AS n_customers
FROM {{asof_join}}
WHERE trade_ms IS NOT NULL
GROUP BY ALL
