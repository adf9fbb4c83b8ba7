SELECT feed_name, date_trunc('minute', arrived_at) AS minute_start,
    count(*) AS n_lines, count(bad_field) AS n_bad, count(bad_field) / count(*) AS bad_share
FROM {{parsed_lines}}
GROUP BY ALL
